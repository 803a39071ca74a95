"""Sum laws that tie the results together, on generated inputs with nulls, repeats and conflicts."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from labgaps.operators import cells as C
from labgaps.operators import histogram as H
from labgaps.operators import spans as S
from labgaps.operators import summary as SU
from labgaps.operators.missingness import lab_missingness
from labgaps.sources.dictionary import read_lab_bounds
from tests.builders import tables

CODES = ["1-1", "2-2", "9-9"]
value = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.5, 1.0, 2.0, -3.0, 1000.0]))
obs_row = st.tuples(
    st.sampled_from(["S", "T"]),
    st.one_of(st.none(), st.integers(1, 4)),
    st.one_of(st.none(), st.integers(-2, 6)),
    st.sampled_from(["LAB-LOINC", "LAB-LOINC", "lab-loinc", "DIAG"]),
    st.sampled_from(CODES),
    value,
)
course_row = st.tuples(
    st.sampled_from(["S", "T"]), st.integers(1, 4), st.integers(-2, 6), st.one_of(st.none(), st.sampled_from([0, 1, 2]))
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(obs_row, min_size=1, max_size=40), st.lists(course_row, max_size=25))
def test_laws(spark, obs, course):
    o, c, b = tables(spark, obs, course)
    bounds = read_lab_bounds(b)
    cells = C.patient_day_cells(C.lab_rows(o), C.severity_days(c), bounds).cache()
    values = C.daily_lab_values(cells)

    miss = {(r.siteid, r.lab): r for r in lab_missingness(cells).collect()}
    for r in miss.values():
        assert 0 <= r.prop_existed <= 1 and abs(r.prop_existed + r.prop_na - 1) < 1e-12

    hist = H.lab_count_histogram(H.patient_lab_counts(values)).collect()
    per_lab = {}
    for r in hist:
        k = (r.siteid, r.lab)
        d, w, p = per_lab.get(k, (0.0, 0, 0))
        per_lab[k] = (d + r.density, w + r.breaks * r.counts, p + r.counts)
    for k, (d, w, p) in per_lab.items():
        assert abs(d - 1) < 1e-9 and w == miss[k].value_existed

    summary = {(r.siteid, r.lab): r for r in SU.lab_summary(values).collect()}
    assert set(summary) == set(per_lab)
    for k, r in summary.items():
        assert r.total_obs == miss[k].value_existed and r.total_patients == per_lab[k][2]

    spans = S.observation_spans(cells)
    sizes = {}
    for r in S.days_with_data_distribution(spans).collect():
        key = (r.siteid, r.severity)
        sizes[key] = sizes.get(key, 0) + r.n_nvals
        assert r.n_severity >= r.n_nvals
    for r in S.last_day_distribution(spans).collect():
        assert r.n_severity == sizes[(r.siteid, r.severity)]
    cells.unpersist()
