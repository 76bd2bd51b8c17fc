"""DuckDB SQL stating what the claim cleaning, gold and rule jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names (``claim_records``, ``provider_records``,
``diagnosis_codes``, ``procedure_costs``). Tests run them and compare with the
Spark jobs. Rounding casts to DECIMAL first so DuckDB rounds half-up on the
decimal value, as Spark does.
"""

_AMOUNT = ("CASE WHEN regexp_full_match(trim(billed_amount), "
           "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
           "THEN TRY_CAST(trim(billed_amount) AS DOUBLE) END")

_NORM = "upper(regexp_replace({c}, '[^A-Za-z0-9]', '', 'g'))"

_TITLE = ("array_to_string(list_transform(string_split(trim({c}), ' '), "
          "lambda w: upper(w[1]) || lower(w[2:])), ' ')")

SILVER_CLAIMS_CTE = f"""
kept AS (
  SELECT *, {_AMOUNT} AS amount FROM claim_records
  WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL AND provider_id IS NOT NULL
),
code_median AS (
  SELECT procedure_code, quantile_disc(amount, 0.5) AS med FROM kept
  WHERE amount IS NOT NULL AND procedure_code IS NOT NULL GROUP BY procedure_code
),
filled1 AS (
  SELECT k.*, coalesce(k.amount, m.med) AS amt1 FROM kept k LEFT JOIN code_median m USING (procedure_code)
),
overall AS (SELECT quantile_disc(amt1, 0.5) AS g FROM filled1 WHERE amt1 IS NOT NULL),
filled AS (
  SELECT f.*, coalesce(f.amt1, (SELECT g FROM overall)) AS amt,
         coalesce(f.diagnosis_code, 'UNKNOWN') AS dcode, coalesce(f.procedure_code, 'UNKNOWN') AS pcode
  FROM filled1 f
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trim(claim_id) ORDER BY landed_at DESC,
      patient_id ASC NULLS LAST, provider_id ASC NULLS LAST, dcode ASC NULLS LAST, pcode ASC NULLS LAST,
      amt ASC NULLS LAST, date ASC NULLS LAST, denial_flag ASC NULLS LAST, source_file ASC NULLS LAST,
      claim_id ASC NULLS LAST) AS rn
  FROM filled
),
silver_claims AS (
  SELECT trim(claim_id) AS claim_id, trim(patient_id) AS patient_id, trim(provider_id) AS provider_id,
         {_NORM.format(c='dcode')} AS diagnosis_code, {_NORM.format(c='pcode')} AS procedure_code,
         amt AS billed_amount,
         CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
         denial_flag
  FROM ranked WHERE rn = 1
)"""

SILVER_PROVIDERS_CTE = f"""
prov_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trim(provider_id)
      ORDER BY doctor_name ASC NULLS LAST, specialty ASC NULLS LAST, loc ASC NULLS LAST) AS rn
  FROM (SELECT *, coalesce(location, 'Unknown') AS loc FROM provider_records
        WHERE provider_id IS NOT NULL AND doctor_name IS NOT NULL AND specialty IS NOT NULL)
),
silver_providers AS (
  SELECT trim(provider_id) AS provider_id, {_TITLE.format(c='doctor_name')} AS doctor_name,
         {_TITLE.format(c='specialty')} AS specialty, {_TITLE.format(c='loc')} AS location
  FROM prov_ranked WHERE rn = 1
)"""

SILVER_DIAGNOSIS_CTE = f"""
diag_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_NORM.format(c='diagnosis_code')}
      ORDER BY category ASC NULLS LAST, severity ASC NULLS LAST) AS rn
  FROM diagnosis_codes
  WHERE diagnosis_code IS NOT NULL AND category IS NOT NULL AND severity IS NOT NULL
),
silver_diagnosis AS (
  SELECT {_NORM.format(c='diagnosis_code')} AS diagnosis_code, {_TITLE.format(c='category')} AS category,
         {_TITLE.format(c='severity')} AS severity
  FROM diag_ranked WHERE rn = 1
)"""

SILVER_COSTS_CTE = f"""
cost_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_NORM.format(c='procedure_code')}
      ORDER BY average_cost ASC NULLS LAST, expected_cost ASC NULLS LAST, reg ASC NULLS LAST) AS rn
  FROM (SELECT *, coalesce(region, 'Unknown') AS reg FROM procedure_costs
        WHERE procedure_code IS NOT NULL AND average_cost IS NOT NULL AND expected_cost IS NOT NULL)
),
silver_costs AS (
  SELECT {_NORM.format(c='procedure_code')} AS procedure_code, average_cost, expected_cost,
         {_TITLE.format(c='reg')} AS region
  FROM cost_ranked WHERE rn = 1
)"""

GOLD_CTE = f"""
{SILVER_CLAIMS_CTE},
{SILVER_PROVIDERS_CTE},
{SILVER_DIAGNOSIS_CTE},
{SILVER_COSTS_CTE},
benchmarks AS (
  SELECT procedure_code, avg(average_cost) AS average_cost, avg(expected_cost) AS expected_cost
  FROM silver_costs GROUP BY procedure_code
),
gold_base AS (
  SELECT c.claim_id, c.patient_id, c.provider_id, c.diagnosis_code, c.procedure_code, c.billed_amount,
         c.date, c.denial_flag,
         coalesce(p.doctor_name, 'Unknown') AS doctor_name, coalesce(p.specialty, 'Unknown') AS specialty,
         coalesce(p.location, 'Unknown') AS location, coalesce(d.category, 'Unknown') AS category,
         coalesce(d.severity, 'Unknown') AS severity, coalesce(b.average_cost, 0.0) AS average_cost,
         coalesce(b.expected_cost, 0.0) AS expected_cost
  FROM silver_claims c
  LEFT JOIN silver_providers p ON c.provider_id = p.provider_id
  LEFT JOIN silver_diagnosis d ON c.diagnosis_code = d.diagnosis_code
  LEFT JOIN benchmarks b ON c.procedure_code = b.procedure_code
),
prov_stats AS (
  SELECT provider_id, count(*) AS provider_claim_count,
         CAST(round(CAST(sum(denial_flag) AS DECIMAL(38, 18)) / count(*), 4) AS DOUBLE) AS provider_risk_score
  FROM gold_base GROUP BY provider_id
),
diag_counts AS (SELECT diagnosis_code, count(*) AS diagnosis_count FROM gold_base GROUP BY diagnosis_code),
patient_freq AS (SELECT patient_id, count(*) AS claim_frequency FROM gold_base GROUP BY patient_id),
gold_features AS (
  SELECT g.*,
         CASE WHEN g.average_cost + 1 <> 0
              THEN CAST(round(CAST(g.billed_amount / (g.average_cost + 1) AS DECIMAL(38, 10)), 2) AS DOUBLE)
         END AS billed_vs_avg_cost,
         CASE WHEN g.billed_amount > g.average_cost THEN 1 ELSE 0 END AS high_cost_flag,
         ps.provider_claim_count, ps.provider_risk_score, dc.diagnosis_count, pf.claim_frequency,
         CASE g.severity WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 WHEN 'Low' THEN 1 ELSE 0 END AS severity_score
  FROM gold_base g
  LEFT JOIN prov_stats ps ON g.provider_id = ps.provider_id
  LEFT JOIN diag_counts dc ON g.diagnosis_code = dc.diagnosis_code
  LEFT JOIN patient_freq pf ON g.patient_id = pf.patient_id
),
rule_checked AS (
  SELECT claim_id, billed_vs_avg_cost, provider_risk_score, list_filter([
      CASE WHEN patient_id IS NULL OR patient_id = '' THEN 'patient_id is missing' END,
      CASE WHEN provider_id IS NULL OR provider_id = '' THEN 'provider_id is missing' END,
      CASE WHEN diagnosis_code IS NULL OR diagnosis_code = '' THEN 'diagnosis_code is missing' END,
      CASE WHEN procedure_code IS NULL OR procedure_code = 'UNKNOWN' THEN 'procedure_code is missing or UNKNOWN' END,
      CASE WHEN billed_amount IS NULL OR isnan(billed_amount) OR billed_amount <= 0
           THEN 'billed_amount must be greater than 0' END,
      CASE WHEN average_cost IS NULL OR isnan(average_cost) OR average_cost <= 0 THEN 'average_cost is 0 or missing' END,
      CASE WHEN expected_cost IS NULL OR isnan(expected_cost) OR expected_cost <= 0
           THEN 'expected_cost is 0 or missing' END,
      CASE WHEN billed_vs_avg_cost IS NULL OR isnan(billed_vs_avg_cost) OR billed_vs_avg_cost <= 0
           THEN 'billed_vs_avg_cost is invalid' END,
      CASE WHEN date IS NULL THEN 'date is missing' END], lambda x: x IS NOT NULL) AS failures
  FROM gold_features
)"""

SILVER_CLAIMS_SQL = f"WITH {SILVER_CLAIMS_CTE} SELECT * FROM silver_claims"
SILVER_PROVIDERS_SQL = f"WITH {SILVER_PROVIDERS_CTE} SELECT * FROM silver_providers"
SILVER_DIAGNOSIS_SQL = f"WITH {SILVER_DIAGNOSIS_CTE} SELECT * FROM silver_diagnosis"
SILVER_COSTS_SQL = f"WITH {SILVER_COSTS_CTE} SELECT * FROM silver_costs"
COST_BENCHMARKS_SQL = f"""WITH {SILVER_COSTS_CTE}
SELECT procedure_code, avg(average_cost) AS average_cost, avg(expected_cost) AS expected_cost
FROM silver_costs GROUP BY procedure_code"""
COST_BENCHMARKS_BY_REGION_SQL = f"""WITH regional AS (
  SELECT {_NORM.format(c='procedure_code')} AS procedure_code, average_cost, expected_cost,
         row_number() OVER (PARTITION BY {_NORM.format(c='procedure_code')},
                            {_TITLE.format(c="coalesce(region, 'Unknown')")}
                            ORDER BY average_cost ASC NULLS LAST, expected_cost ASC NULLS LAST,
                                     coalesce(region, 'Unknown') ASC) AS rn
  FROM procedure_costs
  WHERE procedure_code IS NOT NULL AND average_cost IS NOT NULL AND expected_cost IS NOT NULL
)
SELECT procedure_code, avg(average_cost) AS average_cost, avg(expected_cost) AS expected_cost,
       count(*) AS n_regions
FROM regional WHERE rn = 1 GROUP BY procedure_code"""
GOLD_CLAIM_BASE_SQL = f"WITH {GOLD_CTE} SELECT * FROM gold_base"
GOLD_CLAIM_FEATURES_SQL = f"WITH {GOLD_CTE} SELECT * FROM gold_features"
PROVIDER_STATS_SQL = f"WITH {GOLD_CTE} SELECT * FROM prov_stats"
DIAGNOSIS_COUNTS_SQL = f"WITH {GOLD_CTE} SELECT * FROM diag_counts"
PATIENT_FREQUENCY_SQL = f"WITH {GOLD_CTE} SELECT * FROM patient_freq"
RULE_FAILURES_SQL = f"""WITH {GOLD_CTE}
SELECT claim_id, failures, CAST(len(failures) AS INTEGER) AS n_failures FROM rule_checked"""
CLAIM_PRECHECK_SQL = f"""WITH {GOLD_CTE}
SELECT claim_id, billed_vs_avg_cost, provider_risk_score,
       CASE WHEN len(failures) > 0 THEN 'rule_fail' ELSE 'pass' END AS status, failures AS rule_failures
FROM rule_checked"""
RULE_FAILURE_COUNTS_SQL = f"""WITH {GOLD_CTE},
messages(rule, message) AS (VALUES (0, 'any'), (1, 'patient_id is missing'), (2, 'provider_id is missing'),
  (3, 'diagnosis_code is missing'), (4, 'procedure_code is missing or UNKNOWN'),
  (5, 'billed_amount must be greater than 0'), (6, 'average_cost is 0 or missing'),
  (7, 'expected_cost is 0 or missing'), (8, 'billed_vs_avg_cost is invalid'), (9, 'date is missing'))
SELECT m.rule, m.message,
       (SELECT count(*) FROM rule_checked r
        WHERE CASE WHEN m.rule = 0 THEN len(r.failures) > 0 ELSE list_contains(r.failures, m.message) END)
         AS failing_claims,
       (SELECT count(*) FROM rule_checked) AS total_claims
FROM messages m"""
CLAIM_TRENDS_SQL = f"""WITH {GOLD_CTE}
SELECT CAST(date_trunc('month', date) AS DATE) AS month, provider_id, count(*) AS claims,
       sum(billed_amount) AS total_billed, avg(billed_amount) AS avg_billed,
       count(*) FILTER (WHERE denial_flag = 1) AS denied
FROM gold_base WHERE date IS NOT NULL GROUP BY 1, 2"""
ORPHAN_REFERENCES_SQL = f"""WITH {SILVER_CLAIMS_CTE}, {SILVER_PROVIDERS_CTE}, {SILVER_DIAGNOSIS_CTE},
{SILVER_COSTS_CTE}
SELECT claim_id, 'provider' AS kind, provider_id AS value FROM silver_claims c
  WHERE NOT EXISTS (SELECT 1 FROM silver_providers p WHERE p.provider_id = c.provider_id)
UNION ALL
SELECT claim_id, 'diagnosis', diagnosis_code FROM silver_claims c
  WHERE NOT EXISTS (SELECT 1 FROM silver_diagnosis d WHERE d.diagnosis_code = c.diagnosis_code)
UNION ALL
SELECT claim_id, 'procedure', procedure_code FROM silver_claims c
  WHERE NOT EXISTS (SELECT 1 FROM silver_costs s WHERE s.procedure_code = c.procedure_code)"""
NULL_AUDIT_SQL = """
SELECT column_name, null_count, total_rows FROM (
  UNPIVOT (SELECT count(*) - count(claim_id) AS claim_id, count(*) - count(patient_id) AS patient_id,
                  count(*) - count(provider_id) AS provider_id, count(*) - count(diagnosis_code) AS diagnosis_code,
                  count(*) - count(procedure_code) AS procedure_code,
                  count(*) - count(billed_amount) AS billed_amount, count(*) - count(date) AS date,
                  count(*) - count(denial_flag) AS denial_flag, count(*) - count(source_file) AS source_file,
                  count(*) - count(landed_at) AS landed_at
           FROM claim_records)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)
CROSS JOIN (SELECT count(*) AS total_rows FROM claim_records)"""
EXPECTATION_COUNTS_SQL = """
SELECT 'claims' AS entity, 'valid_claim_id' AS expectation, count(*) FILTER (WHERE claim_id IS NULL) AS failed_rows,
       count(*) AS total_rows FROM claim_records
UNION ALL SELECT 'claims', 'valid_patient_id', count(*) FILTER (WHERE patient_id IS NULL), count(*) FROM claim_records
UNION ALL SELECT 'claims', 'valid_provider_id', count(*) FILTER (WHERE provider_id IS NULL), count(*) FROM claim_records
UNION ALL SELECT 'providers', 'valid_provider_id', count(*) FILTER (WHERE provider_id IS NULL), count(*)
  FROM provider_records
UNION ALL SELECT 'providers', 'valid_doctor_name', count(*) FILTER (WHERE doctor_name IS NULL), count(*)
  FROM provider_records
UNION ALL SELECT 'providers', 'valid_specialty', count(*) FILTER (WHERE specialty IS NULL), count(*)
  FROM provider_records
UNION ALL SELECT 'diagnosis', 'valid_diagnosis_code', count(*) FILTER (WHERE diagnosis_code IS NULL), count(*)
  FROM diagnosis_codes
UNION ALL SELECT 'diagnosis', 'valid_category', count(*) FILTER (WHERE category IS NULL), count(*) FROM diagnosis_codes
UNION ALL SELECT 'diagnosis', 'valid_severity', count(*) FILTER (WHERE severity IS NULL), count(*) FROM diagnosis_codes
UNION ALL SELECT 'costs', 'valid_procedure_code', count(*) FILTER (WHERE procedure_code IS NULL), count(*)
  FROM procedure_costs
UNION ALL SELECT 'costs', 'valid_average_cost', count(*) FILTER (WHERE average_cost IS NULL), count(*)
  FROM procedure_costs
UNION ALL SELECT 'costs', 'valid_expected_cost', count(*) FILTER (WHERE expected_cost IS NULL), count(*)
  FROM procedure_costs"""
CODE_COLLISIONS_SQL = f"""
WITH spellings AS (
  SELECT 'diagnosis_codes.diagnosis_code' AS source, diagnosis_code AS raw FROM diagnosis_codes
  UNION ALL SELECT 'procedure_costs.procedure_code', procedure_code FROM procedure_costs
  UNION ALL SELECT 'claim_records.diagnosis_code', diagnosis_code FROM claim_records
  UNION ALL SELECT 'claim_records.procedure_code', procedure_code FROM claim_records
)
SELECT source, {_NORM.format(c='raw')} AS normalized_code, list_sort(list(DISTINCT raw)) AS raw_codes,
       count(*) AS n_rows
FROM spellings WHERE raw IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT raw) >= 2"""
BILLING_OUTLIERS_SQL = f"""WITH {GOLD_CTE},
known AS (SELECT claim_id, procedure_code, billed_amount FROM gold_base
          WHERE procedure_code NOT IN ('', 'UNKNOWN') AND billed_amount IS NOT NULL AND NOT isnan(billed_amount)),
usual AS (SELECT procedure_code, quantile_disc(billed_amount, 0.25) AS lower_quartile,
                 quantile_disc(billed_amount, 0.75) AS upper_quartile FROM known GROUP BY procedure_code)
SELECT claim_id, procedure_code, billed_amount, lower_quartile, upper_quartile,
       CASE WHEN billed_amount > upper_quartile THEN 'high' ELSE 'low' END AS direction
FROM known JOIN usual USING (procedure_code)
WHERE billed_amount > upper_quartile + 1.5 * (upper_quartile - lower_quartile)
   OR billed_amount < lower_quartile - 1.5 * (upper_quartile - lower_quartile)"""
