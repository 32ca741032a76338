-- One row for each event field of each row of `texts` (id, text), which the enclosing statement
-- defines. `converts` tells whether the field's value fits its type, `well_typed` whether it is
-- also written as that type.
WITH objects AS (
    SELECT id,
           CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS object,
           unnest(range(1, 19)) AS place
    FROM texts
),
spelled AS (
    SELECT * EXCLUDE (object),
           object IS NULL AS malformed,
           coalesce(json_type(object, '$.' || field_name), 'NULL') AS json_kind,
           json_extract_string(object, '$.' || field_name) AS spelling,
           try_cast(regexp_extract(spelling, '^[+-]?[\d.]+([eE][+-]?\d+)?$') AS DOUBLE) AS number
    FROM objects JOIN {{event_fields}} USING (place)
)
SELECT *,
       coalesce(CASE field_type
           WHEN 'timestamp' THEN try_cast(spelling AS TIMESTAMP) IS NOT NULL AND regexp_full_match(
               spelling, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
           WHEN 'double' THEN isfinite(number)
           WHEN 'bigint' THEN number = floor(number) AND try_cast(spelling AS BIGINT) IS NOT NULL
           WHEN 'int' THEN number = floor(number) AND try_cast(spelling AS INT) IS NOT NULL
       END, false) AS converts,
       converts AND CASE field_type
           WHEN 'timestamp' THEN true
           WHEN 'double' THEN json_kind <> 'VARCHAR'
           ELSE json_kind IN ('BIGINT', 'UBIGINT')
       END AS well_typed
FROM spelled
