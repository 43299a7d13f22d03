"""The organisation hierarchy, from top to bottom: roots, sites, companies, sections and crews."""
