-- Listings in one city whose names are at most two edits apart.
-- DuckDB counts edits in bytes, so each pair is first respelled with one byte per code point.
-- uses: cleaned_records
WITH listings AS (
    SELECT brewery_id, lower(strip(brewery_name)) AS name, lower(strip(city)) AS town,
           lower(strip(state_province)) AS state, regexp_extract_all(name, '(?s).') AS letters
    FROM cleaned_records WHERE name <> '' AND town <> '' AND state <> ''
), pairs AS (
    SELECT a.brewery_id AS id_a, b.brewery_id AS id_b, a.letters AS letters_a, b.letters AS letters_b,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM listings a JOIN listings b USING (town, state)
    WHERE a.brewery_id < b.brewery_id AND abs(length(a.name) - length(b.name)) <= 2
)
SELECT id_a, id_b, levenshtein(
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
       )::INT AS edit_distance
FROM pairs
WHERE edit_distance <= 2
