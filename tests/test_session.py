from runsieve.session import STREAM_DEFAULTS, stream_defaults
from tests.support import settings


def test_stream_defaults_respect_user_overrides_and_restore_config(spark):
    user_conf = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "7"}
    with settings(spark, user_conf):
        original_conf = spark.conf.getAll
        with stream_defaults(spark):
            assert {
                key: spark.conf.get(key) for key in STREAM_DEFAULTS
            } == STREAM_DEFAULTS | user_conf
        assert spark.conf.getAll == original_conf
