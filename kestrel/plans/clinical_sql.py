"""Expected-result SQL (DuckDB dialect) stating what the clinical-table jobs return."""

_DIABETES = ["Pregnancies", "Glucose", "BloodPressure", "SkinThickness", "Insulin", "BMI",
             "DiabetesPedigreeFunction", "Age", "Outcome"]
_HEART = ["age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang", "oldpeak", "slope", "ca",
          "thal", "target"]
_VOICE = ["status", "mdvp_fo_hz", "mdvp_fhi_hz", "mdvp_flo_hz", "mdvp_jitter_pct", "mdvp_jitter_abs", "mdvp_rap",
          "mdvp_ppq", "jitter_ddp", "mdvp_shimmer", "mdvp_shimmer_db", "shimmer_apq3", "shimmer_apq5", "mdvp_apq",
          "shimmer_dda", "nhr", "hnr", "rpde", "dfa", "spread1", "spread2", "d2", "ppe"]


def _describe(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, count({col}) AS count, "
            f"avg({col}) AS mean, CASE WHEN count({col}) >= 2 THEN stddev_samp({col}) END AS std, "
            f"CAST(min({col}) AS DOUBLE) AS min, quantile_cont({col}, 0.25) AS q25, quantile_cont({col}, 0.5) AS q50, "
            f"quantile_cont({col}, 0.75) AS q75, CAST(max({col}) AS DOUBLE) AS max FROM {table}")


CLINICAL_DESCRIBE_SQL = "\nUNION ALL\n".join(
    [_describe("diabetes_records", c) for c in _DIABETES]
    + [_describe("heart_records", c) for c in _HEART]
    + [_describe("voice_records", c) for c in _VOICE]
)


def _labels(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST({col} AS VARCHAR) AS label, count(*) AS n, "
            f"count(*) / (SELECT count(*) FROM {table}) AS share FROM {table} GROUP BY {col}")


CLINICAL_LABEL_COUNTS_SQL = "\nUNION ALL\n".join([
    _labels("diabetes_records", "Outcome"), _labels("heart_records", "target"),
    _labels("voice_records", "status"), _labels("articles", "label"),
])

DIABETES_CLASS_MEANS_SQL = "SELECT Outcome, count(*) AS n, " + ", ".join(
    f"avg({c}) AS {c}" for c in _DIABETES[:-1]) + " FROM diabetes_records GROUP BY Outcome"

VOICE_CLASS_MEANS_SQL = "SELECT status, count(*) AS n, " + ", ".join(
    f"avg({c}) AS {c}" for c in _VOICE[1:]) + " FROM voice_records GROUP BY status"

DIABETES_STRATIFIED_SPLIT_SQL = """
WITH r AS (SELECT record_id, Outcome,
                  CAST(('0x' || substr(md5('2:' || CAST(record_id AS VARCHAR)), 1, 15)) AS BIGINT) AS h
           FROM diabetes_records),
c AS (SELECT Outcome, count(*) AS nc, floor(nc * 2 / 10) AS fl, (nc * 2) % 10 AS rem FROM r GROUP BY Outcome),
t AS (SELECT ceil(sum(nc) * 2 / 10.0) - sum(fl) AS left_over FROM c),
q AS (SELECT c.Outcome, fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, Outcome NULLS FIRST) <= left_over
                                  THEN 1 ELSE 0 END AS quota FROM c, t),
k AS (SELECT r.*, row_number() OVER (PARTITION BY r.Outcome ORDER BY h, record_id) AS rk FROM r)
SELECT record_id, k.Outcome, CASE WHEN rk <= quota THEN 'test' ELSE 'train' END AS split
FROM k JOIN q ON k.Outcome IS NOT DISTINCT FROM q.Outcome
"""

HEART_DISTINCT_RECORDS_SQL = """
SELECT min(record_id) AS first_record_id, max(record_id) AS last_record_id, count(*) AS copies, target
FROM heart_records
GROUP BY age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
HAVING count(*) > 1
"""
