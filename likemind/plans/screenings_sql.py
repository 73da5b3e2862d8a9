"""DuckDB reference queries for the jobs in :mod:`likemind.plans.screenings`."""

SCALED_FEATURES_CTE = """
measured AS (
    SELECT screening_id, outcome, md5('42:' || screening_id) AS shuffle,
           [pregnancies, glucose, blood_pressure, skin_thickness, insulin, bmi, pedigree, age]::DOUBLE[] AS raw
    FROM screenings WHERE outcome IN (0, 1)
),
split AS (
    SELECT *, if(row_number() OVER (PARTITION BY outcome ORDER BY shuffle)
                 <= (count(*) OVER (PARTITION BY outcome) + 2) // 3, 'test', 'train') AS split_name
    FROM measured WHERE len(list_filter(raw, lambda x: isfinite(x))) = 8
),
entries AS (SELECT * EXCLUDE (raw), unnest(range(8)) AS slot, unnest(raw) AS x FROM split),
scaling AS (
    SELECT slot, avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM entries WHERE split_name = 'train' GROUP BY slot
),
z_scores AS (SELECT *, (x - centre) / spread AS z FROM entries JOIN scaling USING (slot)),
scaled AS (
    SELECT screening_id, outcome, shuffle, split_name, v
    FROM split LEFT JOIN (SELECT screening_id, list(z ORDER BY slot) AS v FROM z_scores GROUP BY 1) USING (screening_id)
),
train AS (FROM scaled WHERE split_name = 'train'),
test AS (FROM scaled WHERE split_name = 'test')"""

SCREENING_STRATIFIED_SPLIT = (
    f"WITH {SCALED_FEATURES_CTE} SELECT screening_id, outcome, split_name FROM split"
)

SCREENING_STANDARD_SCALING = f"""
WITH {SCALED_FEATURES_CTE}
SELECT screening_id, split_name, outcome, list_transform(v, lambda z: round(z, 9) + 0.0) AS features FROM scaled"""
