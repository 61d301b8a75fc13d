-- Landing order CSV lines whose header or field count breaks the seven-column layout.
WITH l AS (
  SELECT source_file, line_number, line,
         length(regexp_replace(line, '"[^"]*"', '', 'g')) - length(replace(regexp_replace(line, '"[^"]*"', '', 'g'), ';', '')) + 1 AS fields,
         list_contains(string_split(regexp_replace(line, '"[^"]*"', 'q', 'g'), ';'), '') AS has_empty
  FROM order_csv_lines),
d AS (
  SELECT source_file, line_number, CAST(fields AS INTEGER) AS fields,
         CASE WHEN line_number = 1 THEN
                CASE WHEN line <> 'ID_PEDIDO;PRODUTO;VALOR_UNITARIO;QUANTIDADE;DATA_CRIACAO;UF;ID_CLIENTE' THEN 'header_mismatch' END
              WHEN fields < 7 THEN 'too_few_fields' WHEN fields > 7 THEN 'too_many_fields'
              WHEN has_empty THEN 'empty_field' END AS defect
  FROM l)
SELECT source_file, line_number, defect, fields FROM d WHERE defect IS NOT NULL
