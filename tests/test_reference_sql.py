"""Each job against its reference SQL, run by DuckDB over the same exports."""

import pytest

from chairside.operators import bookings, cleaning, identity
from chairside.plans import reports
from chairside.sources import sheets
from tests.compare import compare, data_dir

CASES = [
    ("clean_cancellations", reports.clean_cancellations, cleaning.CLEAN_CANCELLATIONS_SQL),
    ("timestamp_parse", reports.timestamp_parse, cleaning.TIMESTAMP_PARSE_SQL),
    ("name_normalize", reports.name_normalize, cleaning.NAME_NORMALIZE_SQL),
    ("lead_time", reports.lead_time, bookings.LEAD_TIME_SQL),
    ("rebook_rate", reports.rebook_rate, bookings.REBOOK_RATE_SQL),
    ("request_rate", reports.request_rate, bookings.REQUEST_RATE_SQL),
    ("demand_forecast", reports.demand_forecast, bookings.DEMAND_FORECAST_SQL),
    ("utilization_heatmap", reports.utilization_heatmap, bookings.UTILIZATION_HEATMAP_SQL),
    ("pseudonym_map", reports.pseudonym_map, identity.PSEUDONYM_MAP_SQL),
    ("export_discovery", reports.export_discovery, sheets.EXPORT_DISCOVERY_SQL),
    ("header_by_keywords", reports.header_by_keywords, sheets.HEADER_BY_KEYWORDS_SQL),
    ("header_by_density", reports.header_by_density, sheets.HEADER_BY_DENSITY_SQL),
    ("header_promote", reports.header_promote, sheets.HEADER_PROMOTE_SQL),
    ("sheet_ingest", reports.sheet_ingest, sheets.SHEET_INGEST_SQL),
    ("profile_exports", reports.profile_exports, sheets.PROFILE_EXPORTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    root = data_dir(scale)
    problems = compare(job(spark, root), root, sql, tol=1e-9)
    assert not problems, "\n".join(problems)
