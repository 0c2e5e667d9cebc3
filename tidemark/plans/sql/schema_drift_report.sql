-- Source catalog types against the log's column types.
WITH s AS (SELECT DISTINCT column_name,
             CASE lower(trim(regexp_replace(data_type, '\(.*\)', '')))
               WHEN 'text' THEN 'string' WHEN 'character varying' THEN 'string' WHEN 'varchar' THEN 'string'
               WHEN 'character' THEN 'string' WHEN 'char' THEN 'string'
               WHEN 'integer' THEN 'int' WHEN 'int' THEN 'int' WHEN 'bigint' THEN 'bigint'
               WHEN 'smallint' THEN 'smallint' WHEN 'double precision' THEN 'double'
               ELSE lower(trim(regexp_replace(data_type, '\(.*\)', ''))) END AS source_type
           FROM source_columns WHERE table_name = 'visits'),
t AS (SELECT column_name,
             CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                            WHEN 'SMALLINT' THEN 'smallint' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS target_type
      FROM (DESCRIBE visit_log) d(column_name, data_type, n, k, df, e) WHERE column_name <> '_batch')
SELECT coalesce(s.column_name, t.column_name) AS column_name, s.source_type, t.target_type,
       CASE WHEN t.column_name IS NULL THEN 'added' WHEN s.column_name IS NULL THEN 'missing'
            WHEN s.source_type <> t.target_type THEN 'type_changed' ELSE 'same' END AS status
FROM s FULL OUTER JOIN t ON s.column_name = t.column_name
