"""Tests for deriving a Spark session with config overrides."""

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.session import with_settings


def test_application_config_is_rejected_only_as_explicit_override(spark, tmp_path):
    session = spark.newSession()
    # This is how a second `getOrCreate` stores its options.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", str(tmp_path)
    )
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")

    derived = with_settings(session, {"spark.sql.shuffle.partitions": "3"})
    assert derived.conf.get("spark.sql.shuffle.partitions") == "3"
    assert derived.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    with pytest.raises(AnalysisException, match="CANNOT_MODIFY_CONFIG"):
        with_settings(session, {"spark.checkpoint.dir": str(tmp_path)})
