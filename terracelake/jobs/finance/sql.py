"""DuckDB reference queries used to test the finance jobs."""

from terracelake.jobs.population.sql import RUN_IDS_SQL

YEARLY_LINES_SQL = f"""
SELECT report_type, symbol, chi_tieu AS metrics, unnest(range(2019, 2025))::VARCHAR AS variable,
       unnest([y2019, y2020, y2021, y2022, y2023, y2024]) AS value, {RUN_IDS_SQL}
FROM financial_statements"""

CLEANED_TEXT_SQL = r"""
SELECT symbol, report_type, loaded_at,
       regexp_replace(regexp_replace(chi_tieu, '[()*\t\n]', '', 'g'), '^\s+|\s+$', '', 'g') AS label,
       try_cast(regexp_extract(chi_tieu, '[0-9]+') AS BIGINT) AS line_number,
       pieces[1] AS change_amount, pieces[2] AS change_percent,
       IF(regexp_full_match(quote_date_text, '\d{1,2}/\d{1,2}/\d{4}'),
          strftime(try_strptime(quote_date_text, '%d/%m/%Y'), '%Y-%m-%d'), NULL) AS quote_date
FROM (SELECT *, regexp_extract_all(regexp_replace(quote_change_text, '[()|%]', '', 'g'), '\S+') AS pieces
      FROM financial_statements)"""

SHARE_QUOTES_SQL = r"""
WITH parsed AS (
    SELECT *, try_strptime(quote_date_text, ['%d/%m/%Y', '%Y-%m-%d'])::DATE AS quote_date,
        [IF(regexp_full_match(piece, '[+-]?\d+(\.\d+)?'), try_cast(piece AS DOUBLE), NULL)
         FOR piece IN regexp_extract_all(regexp_replace(quote_change_text, '[()|%]', '', 'g'), '\S+')] AS numbers
    FROM financial_statements
    WHERE regexp_full_match(quote_date_text, '\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d{1,2}-\d{1,2}'))
SELECT DISTINCT ON (symbol, quote_date) symbol, quote_date, strftime(quote_date, '%Y%m%d') AS date_id,
       numbers[1] AS change_amount, numbers[2] AS change_percent, loaded_at
FROM parsed WHERE year(quote_date) > 0
ORDER BY loaded_at DESC, quote_change_text DESC NULLS LAST"""
