"""Jobs over all feeds leave no copy of the replies behind."""

import os

import pytest

from marketlake.plans import ingest, reports
from marketlake.session import checkpoint_root


@pytest.mark.parametrize("job", [ingest.quarantine_report, reports.fingerprint_payloads])
def test_the_copy_is_gone_and_the_result_stays(spark, data_root, job):
    result = job(spark, os.path.join(data_root, "odd"))
    folder = checkpoint_root(spark).removeprefix("file:")
    assert not [name for name in os.listdir(folder) if name.startswith("replies-")]
    assert result.count() > 0
