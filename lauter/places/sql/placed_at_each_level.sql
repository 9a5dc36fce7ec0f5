-- Each cleaned row once for its city, once for its state and once for the nation.
-- uses: cleaned_records
SELECT unnest([{place_level: 'city', state: state_province, city: city},
               {place_level: 'state', state: state_province, city: NULL},
               {place_level: 'nation', state: NULL, city: NULL}]) AS place, *
FROM cleaned_records
