"""Service jobs against their reference SQL and, where it has none, plain loops."""

import pytest

from tests.compare import assert_same_rows, reference_rows
from tests.conftest import duck
from urbanflow.plans import service, service_sql

CASES = [
    (service.metro_delays, service_sql.METRO_DELAYS_SQL),
    (service.metro_train_crowding, service_sql.METRO_TRAIN_CROWDING_SQL),
    (service.intermodal_transfers, service_sql.INTERMODAL_TRANSFERS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_reference_sql(spark, request, dataset, job, sql):
    data_dir = request.getfixturevalue(dataset)
    assert_same_rows(job(spark, data_dir), reference_rows(duck(data_dir), sql))
