-- Every flat with one name per place and settlement type: names equal but for case, spaces and ё/е share the spelling with most flats.
WITH places AS (
    SELECT city_id, regexp_replace(trim(city, ' '), ' +', ' ', 'g') AS tidy,
           (SELECT count(*) FROM flats f WHERE f.city_id = c.city_id) AS n
    FROM city c
    WHERE city IS NOT NULL
),
place_spellings AS (
    SELECT replace(lower(tidy), 'ё', 'е') AS key, tidy, sum(n) AS n FROM places GROUP BY ALL
),
place_names AS (
    SELECT key, tidy AS city FROM place_spellings
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY n DESC, tidy) = 1
),
types AS (
    SELECT type_id, regexp_replace(trim(type, ' '), ' +', ' ', 'g') AS tidy,
           (SELECT count(*) FROM flats f WHERE f.type_id = t.type_id) AS n
    FROM settlement_type t
    WHERE type IS NOT NULL
),
type_spellings AS (
    SELECT replace(lower(tidy), 'ё', 'е') AS key, tidy, sum(n) AS n FROM types GROUP BY ALL
),
type_names AS (
    SELECT key, tidy AS type FROM type_spellings
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY n DESC, tidy) = 1
)
SELECT f.id, pn.city, tn.type
FROM flats f
LEFT JOIN places p ON p.city_id = f.city_id
LEFT JOIN place_names pn ON pn.key = replace(lower(p.tidy), 'ё', 'е')
LEFT JOIN types t ON t.type_id = f.type_id
LEFT JOIN type_names tn ON tn.key = replace(lower(t.tidy), 'ё', 'е')
