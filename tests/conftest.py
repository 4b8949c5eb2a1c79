import os

import pytest

from forkcast.jobs import _inputs
from forkcast.presets import PRESETS
from forkcast.session import build_session
from forkcast.sources.tables import read_inspections
from tests import samples

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny plans, for which the optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    for name, table in samples.awkward_tables().items():
        samples.add_file(folder, name, table)
    return str(folder)


@pytest.fixture
def settings(spark):
    """Override Spark session configs for the duration of one test."""
    previous_values = []

    def set_configs(options):
        for key, value in options.items():
            previous_values.append((key, spark.conf.get(key, None)))
            spark.conf.set(key, str(value))

    yield set_configs
    for key, previous in reversed(previous_values):
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@pytest.fixture
def as_if_large(settings):
    """Force small inputs through the large-input code paths: split hot keys and disable broadcast joins."""
    settings(
        {
            "spark.forkcast.minSliceRows": 20,
            "spark.forkcast.broadcastBytes": 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(scope="session")
def full_features(spark, data_dir):
    return {
        preset: _inputs.load_features(spark, data_dir, preset) for preset in PRESETS
    }


@pytest.fixture
def features_built_once(spark, data_dir, full_features, monkeypatch):
    """Reuse the two session-scoped feature tables across jobs that build full features from the sample data."""
    build_features = _inputs.features_of
    sample_files = read_inspections(spark, data_dir).inputFiles()

    def get_cached_features(raw, preset):
        return (
            full_features[preset]
            if preset in full_features and raw.inputFiles() == sample_files
            else build_features(raw, preset)
        )

    monkeypatch.setattr(_inputs, "features_of", get_cached_features)
