"""The study's results stated directly in SQL, for testing the DataFrame code.

Each constant is one result written the plain way, over views named
``observations``, ``clinical_course`` and ``lab_bounds`` (DuckDB dialect).
The SQL follows the definitions literally (a row-level full outer join,
medians over expanded value rows, kernel sums over every value), so it
checks the shortcuts the DataFrame code takes independently.
"""

from __future__ import annotations

# Lab rows, severity days, the row-level join, named rows and strict-mean cells.
CELLS_CTE = """
WITH labs AS (
    SELECT siteid, patient_num, days_since_admission, concept_type, concept_code, value
    FROM observations
    WHERE concept_type = 'LAB-LOINC' AND days_since_admission >= 0
),
sev AS (
    SELECT siteid, patient_num, days_since_admission,
           CASE WHEN severe = 1 THEN 'severe' WHEN severe IS NOT NULL THEN 'nonsevere' END AS severity
    FROM clinical_course
),
joined AS (
    SELECT coalesce(l.siteid, s.siteid) AS siteid,
           coalesce(l.patient_num, s.patient_num) AS patient_num,
           coalesce(l.days_since_admission, s.days_since_admission) AS days_since_admission,
           s.severity, l.concept_type, l.concept_code, l.value
    FROM labs l FULL OUTER JOIN sev s
      ON l.siteid IS NOT DISTINCT FROM s.siteid
     AND l.patient_num IS NOT DISTINCT FROM s.patient_num
     AND l.days_since_admission IS NOT DISTINCT FROM s.days_since_admission
),
named AS (
    SELECT j.siteid, j.patient_num, j.days_since_admission, j.severity,
           coalesce(b.short_name, 'NA') AS lab,
           CASE WHEN isnan(j.value) THEN NULL ELSE j.value END AS value,
           j.value IS NULL OR isnan(j.value) AS missing
    FROM joined j LEFT JOIN lab_bounds b ON j.concept_code = b.loinc
),
cell_rows AS (
    SELECT siteid, patient_num, days_since_admission, severity, lab,
           count(*) AS n_rows, count(value) AS n_present,
           CASE WHEN count(value) = count(*) THEN avg(value) END AS value
    FROM named
    GROUP BY siteid, patient_num, days_since_admission, severity, lab
),
cells AS (
    SELECT siteid, patient_num, days_since_admission, severity, lab, value FROM cell_rows
),
vals AS (
    SELECT * FROM cells WHERE value IS NOT NULL
),
spans AS (
    SELECT siteid, patient_num, severity,
           count(DISTINCT days_since_admission) AS n_values,
           min(days_since_admission) AS min_day, max(days_since_admission) AS max_day,
           max(days_since_admission) - min(days_since_admission) AS time_obs
    FROM cells GROUP BY siteid, patient_num, severity
),
row_counts AS (
    SELECT v.*,
           count(*) OVER (PARTITION BY siteid, lab) AS total_obs,
           count(*) OVER (PARTITION BY siteid, lab, patient_num) AS n_obs_patients
    FROM vals v
),
frequency AS (
    SELECT siteid, lab, m AS n_obs,
           count(CASE WHEN severity = 'nonsevere' THEN 1 END) AS nonsevere,
           count(CASE WHEN severity = 'severe' THEN 1 END) AS severe,
           count(CASE WHEN severity IS NULL THEN 1 END) AS unknown,
           count(CASE WHEN severity IS NOT NULL THEN 1 END) AS both_severities
    FROM (SELECT siteid, lab, patient_num, severity, count(*) AS m FROM vals GROUP BY ALL)
    GROUP BY siteid, lab, m
),
totals AS (
    SELECT siteid,
           count(CASE WHEN severity = 'severe' THEN 1 END) AS n_severe,
           count(CASE WHEN severity = 'nonsevere' THEN 1 END) AS n_nonsevere,
           count(*) AS n_segments
    FROM spans GROUP BY siteid
),
patient_counts AS (
    SELECT siteid, lab, patient_num, count(*) AS n FROM vals GROUP BY siteid, lab, patient_num
),
histogram AS (
    SELECT g.siteid, g.lab, g.breaks::BIGINT AS breaks,
           coalesce(o.counts, 0)::BIGINT AS counts,
           coalesce(o.counts, 0) / g.patients AS density
    FROM (
        SELECT siteid, lab, count(*) AS patients, unnest(range(1, max(n) + 1)) AS breaks
        FROM patient_counts GROUP BY siteid, lab
    ) g
    LEFT JOIN (SELECT siteid, lab, n, count(*) AS counts FROM patient_counts GROUP BY ALL) o
      ON g.siteid = o.siteid AND g.lab = o.lab AND g.breaks = o.n
)
"""

LAB_ROWS_SQL = CELLS_CTE + "SELECT * FROM labs"

SEVERITY_DAYS_SQL = CELLS_CTE + "SELECT * FROM sev"

OBSERVATIONS_WITH_SEVERITY_SQL = CELLS_CTE + "SELECT * FROM joined"

NAMED_OBSERVATIONS_SQL = (
    CELLS_CTE + "SELECT siteid, patient_num, days_since_admission, severity, lab, value FROM named"
)

PATIENT_DAY_CELLS_SQL = CELLS_CTE + "SELECT * FROM cells"

DAILY_LAB_VALUES_SQL = CELLS_CTE + "SELECT * FROM vals"

LAB_MISSINGNESS_SQL = CELLS_CTE + """
SELECT c.siteid, c.lab, count(c.value) AS value_existed,
       count(c.value) / d.patient_days AS prop_existed,
       1 - count(c.value) / d.patient_days AS prop_na
FROM cells c
JOIN (
    SELECT siteid, count(*) AS patient_days
    FROM (SELECT DISTINCT siteid, patient_num, days_since_admission, severity FROM cells)
    GROUP BY siteid
) d ON c.siteid = d.siteid
GROUP BY c.siteid, c.lab, d.patient_days
"""

MISSINGNESS_SHARES_SQL = (
    "WITH m AS (" + LAB_MISSINGNESS_SQL + """)
SELECT siteid, lab, 'Valid value' AS name, prop_existed AS value FROM m
UNION ALL
SELECT siteid, lab, 'NA' AS name, prop_na AS value FROM m
"""
)

MISSINGNESS_LAB_ORDER_SQL = (
    "WITH m AS (" + LAB_MISSINGNESS_SQL + """)
SELECT siteid, lab, value_existed,
       row_number() OVER (PARTITION BY siteid ORDER BY value_existed, lab)::INTEGER AS lab_rank
FROM m
"""
)

SITE_DENOMINATORS_SQL = CELLS_CTE + """
SELECT siteid,
       count(DISTINCT coalesce(patient_num::VARCHAR, '<null>')) AS patients,
       count(DISTINCT (patient_num, days_since_admission, severity)) AS patient_days,
       count(DISTINCT (patient_num, severity)) AS segments,
       count(*) AS cells,
       count(value) AS "values"
FROM cells GROUP BY siteid
"""

COURSE_CONFLICTS_SQL = CELLS_CTE + """
SELECT siteid, patient_num, days_since_admission, count(*) AS n_rows,
       count(CASE WHEN severity = 'severe' THEN 1 END) AS n_severe
FROM sev
GROUP BY siteid, patient_num, days_since_admission
HAVING count(CASE WHEN severity = 'severe' THEN 1 END) > 0
   AND count(CASE WHEN severity = 'nonsevere' THEN 1 END) > 0
"""

UNMAPPED_CODE_COUNTS_SQL = CELLS_CTE + """
SELECT siteid, concept_code, count(*) AS n_rows,
       count(DISTINCT coalesce(patient_num::VARCHAR, '<null>')) AS n_patients,
       count(CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN 1 END) AS n_values
FROM labs
WHERE concept_code NOT IN (SELECT loinc FROM lab_bounds)
GROUP BY siteid, concept_code
"""

VOIDED_CELLS_SQL = CELLS_CTE + """
SELECT siteid, lab,
       count(CASE WHEN n_present > 0 AND n_present < n_rows THEN 1 END) AS voided,
       count(CASE WHEN n_present = 0 THEN 1 END) AS all_missing,
       count(value) AS present
FROM cell_rows GROUP BY siteid, lab
"""

PATIENT_LAB_COUNTS_SQL = CELLS_CTE + "SELECT * FROM patient_counts"

LAB_COUNT_HISTOGRAM_SQL = CELLS_CTE + "SELECT * FROM histogram"

HISTOGRAM_SMALL_COUNT_MASK_SQL = CELLS_CTE + """
SELECT siteid, lab, breaks,
       CASE WHEN counts > 0 AND counts < 10 THEN NULL ELSE counts END AS counts,
       CASE WHEN counts > 0 AND counts < 10 THEN NULL ELSE density END AS density,
       counts > 0 AND counts < 10 AS suppressed
FROM histogram
"""

LAB_COUNT_RIDGELINE_SQL = CELLS_CTE + """
SELECT h.siteid, h.lab, h.breaks, h.counts,
       dense_rank() OVER (PARTITION BY h.siteid ORDER BY t.kept DESC, h.lab)::INTEGER AS lab_rank
FROM histogram h JOIN (
    SELECT siteid, lab, sum(counts) AS kept FROM histogram WHERE breaks < 30 GROUP BY ALL HAVING sum(counts) > 0
) t ON h.siteid = t.siteid AND h.lab = t.lab
WHERE h.breaks < 30
"""

OBSERVATION_SPANS_SQL = CELLS_CTE + "SELECT * FROM spans"

DAYS_WITH_DATA_DISTRIBUTION_SQL = CELLS_CTE + """
SELECT siteid, severity,
       sum(count(*)) OVER (PARTITION BY siteid, severity)::BIGINT AS n_severity,
       n_values, count(*) AS n_nvals
FROM spans GROUP BY siteid, severity, n_values
"""

LAST_DAY_DISTRIBUTION_SQL = CELLS_CTE + """
SELECT siteid, severity,
       sum(count(*)) OVER (PARTITION BY siteid, severity)::BIGINT AS n_severity,
       max_day, count(*) AS n_maxday
FROM spans GROUP BY siteid, severity, max_day
"""

SEGMENT_SIZES_SQL = CELLS_CTE + """
SELECT siteid, severity, n_values, min_day, max_day, time_obs,
       count(*) OVER (PARTITION BY siteid, severity) AS n_severity
FROM spans
"""

SEVERITY_TOTALS_SQL = CELLS_CTE + "SELECT * FROM totals"

SEVERITY_FREQUENCY_SQL = CELLS_CTE + "SELECT * FROM frequency"

SEVERITY_FREQUENCY_SHARES_SQL = CELLS_CTE + """
SELECT f.*,
       CASE WHEN t.n_nonsevere > 0 THEN f.nonsevere / t.n_nonsevere END AS prop_nonsevere,
       CASE WHEN t.n_severe > 0 THEN f.severe / t.n_severe END AS prop_severe,
       CASE WHEN t.n_segments > 0 THEN f.both_severities / t.n_segments END AS prop_both
FROM frequency f JOIN totals t ON f.siteid = t.siteid
"""

FREQUENCY_BIN_EDGES_SQL = CELLS_CTE + """
, edges AS (
    SELECT DISTINCT siteid, e
    FROM (SELECT siteid, max(n_obs) AS top FROM frequency GROUP BY siteid) m,
         unnest([0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 20, 30, top]) AS u(e)
),
pairs AS (
    SELECT siteid, e AS bin_lo, lead(e) OVER (PARTITION BY siteid ORDER BY e) AS bin_hi FROM edges
)
SELECT siteid, '(' || bin_lo || ',' || bin_hi || ']' AS obs_bin, bin_lo::BIGINT AS bin_lo, bin_hi::BIGINT AS bin_hi
FROM pairs WHERE bin_hi IS NOT NULL
"""

LAB_ROW_COUNTS_SQL = CELLS_CTE + """
SELECT r.siteid, r.patient_num, r.days_since_admission, r.severity, r.lab, r.value,
       r.total_obs, p.total_patients, r.n_obs_patients
FROM row_counts r JOIN (
    SELECT siteid, lab, count(DISTINCT coalesce(patient_num::VARCHAR, '<null>')) AS total_patients
    FROM vals GROUP BY siteid, lab
) p ON r.siteid = p.siteid AND r.lab = p.lab
"""

MEDIAN_COUNTS_BY_LAB_SQL = CELLS_CTE + """
SELECT siteid, lab, quantile_cont(n_obs_patients, 0.5) AS median_obs FROM row_counts GROUP BY siteid, lab
"""

MEDIAN_COUNTS_BY_SEVERITY_SQL = CELLS_CTE + """
SELECT siteid, severity, quantile_cont(n_obs_patients, 0.5) AS median_obs
FROM row_counts GROUP BY siteid, severity
"""

ABOVE_MEDIAN_COUNTS_SQL = CELLS_CTE + """
, medians AS (
    SELECT siteid, lab, quantile_cont(n_obs_patients, 0.5) AS median_obs FROM row_counts GROUP BY siteid, lab
),
segs AS (
    SELECT DISTINCT siteid, lab, patient_num, severity, n_obs_patients FROM row_counts
)
SELECT s.siteid, s.lab,
       count(CASE WHEN n_obs_patients > median_obs THEN 1 END) AS n_greater0,
       count(CASE WHEN n_obs_patients > median_obs + 1 THEN 1 END) AS n_greater1,
       count(CASE WHEN n_obs_patients > median_obs + 2 THEN 1 END) AS n_greater2
FROM segs s JOIN medians m ON s.siteid = m.siteid AND s.lab = m.lab
GROUP BY s.siteid, s.lab
"""

LAB_SUMMARY_SQL = CELLS_CTE + """
, medians AS (
    SELECT siteid, lab, quantile_cont(n_obs_patients, 0.5) AS median_obs FROM row_counts GROUP BY siteid, lab
),
sev_medians AS (
    SELECT siteid,
           quantile_cont(n_obs_patients, 0.5) FILTER (WHERE severity = 'nonsevere') AS med_non,
           quantile_cont(n_obs_patients, 0.5) FILTER (WHERE severity = 'severe') AS med_sev
    FROM row_counts GROUP BY siteid
),
segs AS (
    SELECT DISTINCT siteid, lab, patient_num, severity, n_obs_patients FROM row_counts
),
above AS (
    SELECT s.siteid, s.lab,
           count(CASE WHEN n_obs_patients > median_obs THEN 1 END) AS n_greater0,
           count(CASE WHEN n_obs_patients > median_obs + 1 THEN 1 END) AS n_greater1,
           count(CASE WHEN n_obs_patients > median_obs + 2 THEN 1 END) AS n_greater2
    FROM segs s JOIN medians m ON s.siteid = m.siteid AND s.lab = m.lab
    GROUP BY s.siteid, s.lab
),
per_lab AS (
    SELECT siteid, lab, count(*) AS total_obs,
           count(DISTINCT coalesce(patient_num::VARCHAR, '<null>')) AS total_patients,
           bool_or(severity = 'severe') AS has_sev, bool_or(severity = 'nonsevere') AS has_non
    FROM vals GROUP BY siteid, lab
)
SELECT p.siteid, p.lab, p.total_obs, p.total_patients, m.median_obs AS median_obs_per_patient,
       CASE WHEN p.has_non THEN s.med_non END AS median_obs_per_non_severe_patient,
       CASE WHEN p.has_sev THEN s.med_sev END AS median_obs_per_severe_patient,
       a.n_greater0, a.n_greater1, a.n_greater2
FROM per_lab p
JOIN medians m ON p.siteid = m.siteid AND p.lab = m.lab
JOIN sev_medians s ON p.siteid = s.siteid
JOIN above a ON p.siteid = a.siteid AND p.lab = a.lab
"""

VALUES_WITH_RANGES_SQL = CELLS_CTE + """
SELECT v.*, b.loinc, b.name, b.units, b.lb, b.ub, b.reference_low, b.reference_high
FROM vals v LEFT JOIN lab_bounds b ON v.lab = b.short_name
"""

LAB_VALUE_OUTLIERS_SQL = CELLS_CTE + """
SELECT v.siteid, v.lab, v.severity, count(*) AS n_values,
       count(CASE WHEN v.value < b.lb THEN 1 END) AS below_lb,
       count(CASE WHEN v.value > b.ub THEN 1 END) AS above_ub,
       count(CASE WHEN v.value < b.reference_low THEN 1 END) AS below_reference,
       count(CASE WHEN v.value > b.reference_high THEN 1 END) AS above_reference
FROM vals v JOIN lab_bounds b ON v.lab = b.short_name
GROUP BY v.siteid, v.lab, v.severity
"""

LAB_VALUE_BANDWIDTH_SQL = CELLS_CTE + """
, stats AS (
    SELECT siteid, lab, severity, count(*) AS n, stddev_samp(value) AS sd,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr, min(value) AS first_value
    FROM vals GROUP BY siteid, lab, severity HAVING count(*) >= 2
)
SELECT siteid, lab, severity, n, sd, iqr,
       0.9 * (CASE WHEN least(sd, iqr / 1.34) <> 0 THEN least(sd, iqr / 1.34)
                   WHEN sd <> 0 THEN sd
                   WHEN abs(first_value) <> 0 THEN abs(first_value)
                   ELSE 1.0 END) * pow(n, -0.2) AS bandwidth
FROM stats
"""

LAB_VALUE_DENSITY_SQL = CELLS_CTE + """
, stats AS (
    SELECT siteid, lab, severity, count(*) AS n, stddev_samp(value) AS sd,
           quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
           min(value) AS mn, max(value) AS mx
    FROM vals GROUP BY siteid, lab, severity HAVING count(*) >= 2
),
bw AS (
    SELECT *,
           0.9 * (CASE WHEN least(sd, iqr / 1.34) <> 0 THEN least(sd, iqr / 1.34)
                       WHEN sd <> 0 THEN sd
                       WHEN abs(mn) <> 0 THEN abs(mn)
                       ELSE 1.0 END) * pow(n, -0.2) AS bandwidth
    FROM stats
),
grid AS (
    SELECT bw.siteid, bw.lab, bw.severity, bw.n, bw.bandwidth, r.g AS grid_index,
           bw.mn + r.g * (bw.mx - bw.mn) / 511 AS x
    FROM bw CROSS JOIN range(512) AS r(g)
),
kernel AS (
    SELECT g.siteid, g.lab, g.severity, g.grid_index,
           sum(exp(-0.5 * pow((g.x - v.value) / g.bandwidth, 2))) AS k
    FROM grid g JOIN vals v
      ON g.siteid = v.siteid AND g.lab = v.lab AND g.severity IS NOT DISTINCT FROM v.severity
    GROUP BY g.siteid, g.lab, g.severity, g.grid_index
),
dens AS (
    SELECT g.siteid, g.lab, g.severity, g.grid_index::INTEGER AS grid_index, g.x,
           k.k / sqrt(2 * pi()) / (g.n * g.bandwidth) AS density, g.n, g.bandwidth
    FROM grid g JOIN kernel k
      ON g.siteid = k.siteid AND g.lab = k.lab AND g.severity IS NOT DISTINCT FROM k.severity
     AND g.grid_index = k.grid_index
)
SELECT d.siteid, d.lab, d.severity, d.grid_index, d.x, d.density,
       d.density / max(d.density) OVER (PARTITION BY d.siteid, d.lab) AS width,
       d.n, d.bandwidth, b.lb, b.ub, b.reference_low, b.reference_high
FROM dens d LEFT JOIN lab_bounds b ON d.lab = b.short_name
"""

READ_LAB_BOUNDS_SQL = """
SELECT trim(loinc) AS loinc, trim(name) AS name, trim(short_name) AS short_name, trim(units) AS units,
       lb, ub, reference_low, reference_high
FROM lab_bounds
"""

READ_LAB_MAP_SQL = """
SELECT trim(loinc) AS loinc, trim(name) AS name, trim(short_name) AS short_name, trim(units) AS units,
       reference_low, reference_high
FROM lab_map
"""

LAB_TOTALS_SQL = (
    "WITH s AS (" + LAB_SUMMARY_SQL + """),
r AS (
    SELECT siteid, lab, row_number() OVER (PARTITION BY siteid ORDER BY (total_obs + total_patients) / 2, lab)::INTEGER AS lab_rank
    FROM s
)
SELECT s.siteid, s.lab, 'total_obs' AS name, s.total_obs AS value, r.lab_rank FROM s JOIN r USING (siteid, lab)
UNION ALL
SELECT s.siteid, s.lab, 'total_patients' AS name, s.total_patients AS value, r.lab_rank FROM s JOIN r USING (siteid, lab)
"""
)

SEVERITY_FREQUENCY_SERIES_SQL = CELLS_CTE + """
, kept AS (SELECT * FROM frequency WHERE n_obs <= 90),
r AS (
    SELECT siteid, lab, row_number() OVER (PARTITION BY siteid ORDER BY median(n_obs), lab)::INTEGER AS lab_rank
    FROM kept GROUP BY siteid, lab
)
SELECT k.siteid, k.lab, k.n_obs, 'Severe patients' AS name, k.severe AS value, r.lab_rank FROM kept k JOIN r USING (siteid, lab)
UNION ALL
SELECT k.siteid, k.lab, k.n_obs, 'Non-severe patients' AS name, k.nonsevere AS value, r.lab_rank FROM kept k JOIN r USING (siteid, lab)
"""

BINNED_FREQUENCY_COUNTS_SQL = (
    "WITH bins AS (" + FREQUENCY_BIN_EDGES_SQL + "), f AS (" + SEVERITY_FREQUENCY_SQL + """),
sums AS (
    SELECT f.siteid, f.lab, b.obs_bin, b.bin_lo, b.bin_hi,
           sum(f.both_severities) AS a, sum(f.severe) AS s, sum(f.nonsevere) AS n
    FROM f JOIN bins b ON f.siteid = b.siteid AND f.n_obs > b.bin_lo AND f.n_obs <= b.bin_hi
    GROUP BY ALL
),
long AS (
    SELECT siteid, lab, obs_bin, bin_lo, bin_hi, 'All patients' AS name, a::BIGINT AS value FROM sums
    UNION ALL SELECT siteid, lab, obs_bin, bin_lo, bin_hi, 'Severe patients', s::BIGINT FROM sums
    UNION ALL SELECT siteid, lab, obs_bin, bin_lo, bin_hi, 'Non-severe patients', n::BIGINT FROM sums
),
r AS (
    SELECT siteid, lab, row_number() OVER (PARTITION BY siteid ORDER BY median(value), lab)::INTEGER AS lab_rank
    FROM long GROUP BY siteid, lab
)
SELECT long.*, r.lab_rank FROM long JOIN r USING (siteid, lab)
"""
)

BINNED_FREQUENCY_SHARES_SQL = (
    "WITH bins AS (" + FREQUENCY_BIN_EDGES_SQL + "), f AS (" + SEVERITY_FREQUENCY_SHARES_SQL + """),
sums AS (
    SELECT f.siteid, f.lab, b.obs_bin, b.bin_lo, b.bin_hi,
           sum(f.prop_both) AS a, sum(f.prop_severe) AS s, sum(f.prop_nonsevere) AS n
    FROM f JOIN bins b ON f.siteid = b.siteid AND f.n_obs > b.bin_lo AND f.n_obs <= b.bin_hi
    GROUP BY ALL
),
long AS (
    SELECT siteid, lab, obs_bin, bin_lo, bin_hi, 'Compared to all patients' AS name, a AS value FROM sums
    UNION ALL SELECT siteid, lab, obs_bin, bin_lo, bin_hi, 'Compared to all severe patients', s FROM sums
    UNION ALL SELECT siteid, lab, obs_bin, bin_lo, bin_hi, 'Compared to all non-severe patients', n FROM sums
),
r AS (
    SELECT siteid, lab,
           row_number() OVER (PARTITION BY siteid ORDER BY median(value) NULLS LAST, lab)::INTEGER AS lab_rank
    FROM long GROUP BY siteid, lab
)
SELECT long.siteid, long.lab, long.obs_bin, long.bin_lo, long.bin_hi, long.name, long.value,
       format('{:.2f}', long.value)::DOUBLE AS label, r.lab_rank
FROM long JOIN r USING (siteid, lab)
"""
)

LAB_MISSINGNESS_BY_WEEK_SQL = CELLS_CTE + """
, weekly AS (SELECT *, floor(days_since_admission / 7)::INTEGER AS week FROM cells)
SELECT c.siteid, c.week, c.lab, count(c.value) AS value_existed, d.patient_days,
       count(c.value) / d.patient_days AS prop_existed
FROM weekly c
JOIN (
    SELECT siteid, week, count(*) AS patient_days
    FROM (SELECT DISTINCT siteid, patient_num, days_since_admission, severity, week FROM weekly)
    GROUP BY siteid, week
) d ON c.siteid = d.siteid AND c.week = d.week
GROUP BY c.siteid, c.week, c.lab, d.patient_days
"""
