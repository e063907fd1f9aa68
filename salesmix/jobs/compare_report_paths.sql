-- uses: category_share_report_keep_blanks, category_share_report, direct_share_report
-- Values of the three reports that are not all the same.
WITH by_sql AS (
    UNPIVOT (SELECT category_name_en, CAST(COLUMNS(* EXCLUDE (category_name_en, category_type)) AS DOUBLE) FROM category_share_report_keep_blanks)
    ON COLUMNS(* EXCLUDE (category_name_en)) INTO NAME measure VALUE v
),
by_spark AS (
    UNPIVOT (SELECT category_name_en, CAST(COLUMNS(* EXCLUDE (category_name_en, category_type)) AS DOUBLE) FROM category_share_report)
    ON COLUMNS(* EXCLUDE (category_name_en)) INTO NAME measure VALUE v
),
direct AS (
    UNPIVOT (SELECT category_name_en, CAST(COLUMNS(* EXCLUDE (category_name_en, category_type)) AS DOUBLE) FROM direct_share_report)
    ON COLUMNS(* EXCLUDE (category_name_en)) INTO NAME measure VALUE v
)
SELECT category_name_en, measure, a.v AS sql_value, b.v AS spark_value, c.v AS direct_value
FROM by_sql a FULL JOIN by_spark b USING (category_name_en, measure) FULL JOIN direct c USING (category_name_en, measure)
WHERE a.v IS DISTINCT FROM b.v OR b.v IS DISTINCT FROM c.v
