from contextlib import ExitStack

from tablewright.runtime import SHUFFLE_CLEANUP_SETTING, _eager_shuffle_cleanup


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_write_ends(spark):
    with ExitStack() as second_write:
        with _eager_shuffle_cleanup(spark):
            second_write.enter_context(_eager_shuffle_cleanup(spark))
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
