-- The non-blank lines, with a document where the line is one JSON object. DuckDB would also
-- accept NaN and trailing commas, so these are looked for outside the line's strings.
SELECT *, CASE
    WHEN json_valid(line) AND ltrim(line, ' ' || chr(9)) LIKE '{%'
        AND NOT regexp_matches(regexp_replace(line, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
    THEN line::JSON END AS document
FROM export_lines WHERE trim(line, ' ' || chr(9)) <> ''
