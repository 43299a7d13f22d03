-- uses: accepted_rows
SELECT workbook, row_no, texts[place['Item'][1]] AS cost_item, texts[place['Group'][1]] AS cost_group
FROM accepted_rows WHERE sheet = 'cost_items'
