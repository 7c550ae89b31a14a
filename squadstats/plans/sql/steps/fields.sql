SELECT
  msg_offset,
  value,
  coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
  CASE WHEN json_type(doc, '$.team_year') = 'VARCHAR' THEN doc ->> '$.team_year' END AS team_year_text,
  coalesce(json_type(doc, '$.european') IN ('BOOLEAN', 'NULL'), true) AND coalesce(json_type(doc, '$.african') IN ('BOOLEAN', 'NULL'), true) AND coalesce(json_type(doc, '$.namerican') IN ('BOOLEAN', 'NULL'), true) AND coalesce(json_type(doc, '$.samerican') IN ('BOOLEAN', 'NULL'), true) AND coalesce(json_type(doc, '$.asian') IN ('BOOLEAN', 'NULL'), true) AND coalesce(json_type(doc, '$.oceania') IN ('BOOLEAN', 'NULL'), true) AS flags_ok,
  coalesce(CASE WHEN json_type(doc, '$.european') = 'BOOLEAN' THEN CAST(doc ->> '$.european' AS BOOLEAN) END, false) AS european,
    coalesce(CASE WHEN json_type(doc, '$.african') = 'BOOLEAN' THEN CAST(doc ->> '$.african' AS BOOLEAN) END, false) AS african,
    coalesce(CASE WHEN json_type(doc, '$.namerican') = 'BOOLEAN' THEN CAST(doc ->> '$.namerican' AS BOOLEAN) END, false) AS namerican,
    coalesce(CASE WHEN json_type(doc, '$.samerican') = 'BOOLEAN' THEN CAST(doc ->> '$.samerican' AS BOOLEAN) END, false) AS samerican,
    coalesce(CASE WHEN json_type(doc, '$.asian') = 'BOOLEAN' THEN CAST(doc ->> '$.asian' AS BOOLEAN) END, false) AS asian,
    coalesce(CASE WHEN json_type(doc, '$.oceania') = 'BOOLEAN' THEN CAST(doc ->> '$.oceania' AS BOOLEAN) END, false) AS oceania,
  CASE WHEN json_type(doc, '$.potential') = 'VARCHAR' AND regexp_full_match(doc ->> '$.potential', '[+-]?[0-9]+') THEN TRY_CAST(doc ->> '$.potential' AS BIGINT) END AS potential,
    CASE WHEN json_type(doc, '$.overall') = 'VARCHAR' AND regexp_full_match(doc ->> '$.overall', '[+-]?[0-9]+') THEN TRY_CAST(doc ->> '$.overall' AS BIGINT) END AS overall,
    CASE WHEN json_type(doc, '$.pace') = 'VARCHAR' AND regexp_full_match(doc ->> '$.pace', '[+-]?[0-9]+') THEN TRY_CAST(doc ->> '$.pace' AS BIGINT) END AS pace,
    CASE WHEN json_type(doc, '$.defending') = 'VARCHAR' AND regexp_full_match(doc ->> '$.defending', '[+-]?[0-9]+') THEN TRY_CAST(doc ->> '$.defending' AS BIGINT) END AS defending,
    CASE WHEN json_type(doc, '$.shooting') = 'VARCHAR' AND regexp_full_match(doc ->> '$.shooting', '[+-]?[0-9]+') THEN TRY_CAST(doc ->> '$.shooting' AS BIGINT) END AS shooting,
    CASE WHEN json_type(doc, '$.passing') = 'VARCHAR' AND regexp_full_match(doc ->> '$.passing', '[+-]?[0-9]+') THEN TRY_CAST(doc ->> '$.passing' AS BIGINT) END AS passing,
    CASE WHEN json_type(doc, '$.dribbling') = 'VARCHAR' AND regexp_full_match(doc ->> '$.dribbling', '[+-]?[0-9]+') THEN TRY_CAST(doc ->> '$.dribbling' AS BIGINT) END AS dribbling,
    CASE WHEN json_type(doc, '$.physical') = 'VARCHAR' AND regexp_full_match(doc ->> '$.physical', '[+-]?[0-9]+') THEN TRY_CAST(doc ->> '$.physical' AS BIGINT) END AS physical,
    CASE WHEN json_type(doc, '$.wages') = 'VARCHAR' AND regexp_full_match(doc ->> '$.wages', '[+-]?[0-9]+') THEN TRY_CAST(doc ->> '$.wages' AS BIGINT) END AS wages,
    CASE WHEN json_type(doc, '$.country') = 'VARCHAR' AND regexp_full_match(doc ->> '$.country', '[+-]?[0-9]+') THEN TRY_CAST(doc ->> '$.country' AS BIGINT) END AS country
FROM parsed
