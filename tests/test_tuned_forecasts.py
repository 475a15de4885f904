import pytest

from marketroad.plans import forecasting
from tests.builders import export_time, frame


@pytest.mark.parametrize("job", ["forecast_validation", "forecast_with_tuned_orders"])
def test_search_and_forecasts_share_one_reading_of_the_jams(spark, monkeypatch, job):
    rows = [{"row_id": h, "time": export_time(6, h), "street": "A", "median_delay": 50.0 + h % 5} for h in range(24)]
    jams, read = frame(spark, "jams", rows), []
    monkeypatch.setattr(forecasting, "read_table", lambda *args: read.append(args) or jams)
    assert getattr(forecasting, job)(spark, "folder").count() > 0
    assert len(read) == 1
