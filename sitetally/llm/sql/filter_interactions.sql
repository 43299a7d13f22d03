WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
        concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ) AS failed
    FROM texts
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5
),
fates AS (
    SELECT *, coalesce(list_min([instr(filter_order, own) FOR own IN split(failed, '') IF own != '']), 6) AS goes_at,
        unnest(range(1, 6))::INT AS step
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), orders
),
steps AS (
    SELECT part, filter_order, step,
        sum(if(goes_at > step, n, 0))::BIGINT AS kept,
        sum(if(goes_at = step, n, 0))::BIGINT AS removed,
        sum(if(goes_at < step AND contains(failed, filter_order[step]), n, 0))::BIGINT AS redundant,
        sum(if(failed = filter_order[step], n, 0))::BIGINT AS unique_fails,
        sum(if(goes_at = step AND good, n, 0))::BIGINT AS good_lost,
        sum(if(goes_at = step AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY part, filter_order, step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM steps
