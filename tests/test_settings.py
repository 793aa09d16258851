"""Tests for settings and derived Kafka options. All hosts and credentials are fake."""

import pytest

from eventlake.settings import Config, PipelineSettings, SettingsError, destination_from
from eventlake.sources.folders import FolderDestination
from eventlake.sources.kafka import KafkaBroker, total_offset_lag

SETTINGS = {
    "eventlake.location": "/warehouse",
    "kafka.bootstrap.servers": "broker.invalid:9092",
    "kafka.topic": " orders.created, orders.updated,,orders.created",
    "kafka.api.key": "made-up-key",
    "kafka.api.secret": 'made-up-"secret"',
}


@pytest.fixture(autouse=True)
def no_login_in_environment(monkeypatch):
    for suffix in ("KEY", "SECRET"):
        monkeypatch.delenv(f"EVENTLAKE_KAFKA_API_{suffix}", raising=False)


def make_settings(overrides: dict[str, str]) -> PipelineSettings:
    return PipelineSettings.from_config(Config(SETTINGS, overrides))


def test_reader_starts_at_earliest_offsets_and_tolerates_data_loss():
    subscription = make_settings(
        {"eventlake.source.option.maxOffsetsPerTrigger": "9"}
    ).subscription
    assert subscription.source.reader_options(subscription.topics) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            r'username="made-up-key" password="made-up-\"secret\"";'
        ),
        "subscribe": "orders.created,orders.updated",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "1000000",
        "maxOffsetsPerTrigger": "9",
    }


def test_settings_repr_hides_credentials():
    assert "made-up" not in repr(make_settings({}))


@pytest.mark.parametrize("key", SETTINGS)
def test_missing_setting_error_includes_key(key):
    with pytest.raises(SettingsError, match=key):
        make_settings({key: " "})


@pytest.mark.parametrize("key", ["eventlake.continuous", "eventlake.source"])
def test_invalid_value_error_includes_key(key):
    with pytest.raises(SettingsError, match=f"{key} must be one of"):
        make_settings({key: "perhaps"})


def test_credentials_can_be_read_from_environment(monkeypatch):
    monkeypatch.setenv("EVENTLAKE_KAFKA_API_KEY", "made-up-key")
    monkeypatch.setenv("EVENTLAKE_KAFKA_API_SECRET", "made-up-secret")
    options = destination_from(Config()).connection_options()
    assert 'password="made-up-secret"' in options["kafka.sasl.jaas.config"]


def test_destination_defaults_to_local_broker_unless_path_is_set():
    assert destination_from(Config()) == KafkaBroker("localhost:9092")
    folder_config = Config({"spark.eventlake.destination.path": "/outgoing"})
    assert destination_from(folder_config) == FolderDestination("/outgoing")


def test_maintenance_needs_no_broker_settings():
    config = Config(
        {"eventlake.location": "/warehouse", "eventlake.rule.has_id": "order_id != ''"}
    )
    settings = PipelineSettings.from_config(config, ingest=False)
    assert settings == PipelineSettings(
        "/warehouse", extra_rules={"has_id": "order_id != ''"}
    )


def test_offset_lag_is_summed_across_partitions():
    progress = {
        "endOffset": {"t": {"0": 5, "1": 9}},
        "latestOffset": {"t": {"0": 8, "1": 10}},
    }
    assert total_offset_lag(progress) == 4
    assert total_offset_lag({"endOffset": None, "latestOffset": None}) == 0
