"""Pipeline and publisher settings, parsed from string key-value configuration.

See the README for the supported keys. Each key also accepts a ``spark.`` prefix, because
``spark-submit --conf`` only forwards keys with that prefix.
"""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import SparkSession

from eventlake.sources.folders import FOLDER_FORMATS, FolderDestination, FolderSource
from eventlake.sources.kafka import KafkaBroker, SaslCredentials
from eventlake.sources.records import MessageSource
from eventlake.tables import Warehouse

DEFAULT_SERVERS = "localhost:9092"

# Micro-batch size limit for streams between layers, so a long catch-up checkpoints its progress.
DEFAULT_BATCH_BYTES = 256 * 2**30


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid."""


class Config:
    """String key-value configuration. Blank values are treated as missing."""

    def __init__(self, *layers: Mapping[str, str]) -> None:
        self._values = {
            key.removeprefix("spark."): value
            for layer in layers
            for key, value in layer.items()
        }

    @classmethod
    def of_session(
        cls, spark: SparkSession, overrides: Mapping[str, str] | None = None
    ) -> Self:
        """Load the session's configuration, with ``overrides`` taking precedence."""
        return cls(spark.conf.getAll, overrides or {})

    def get(self, key: str, default: str = "") -> str:
        """Return a setting, or ``default`` if it is missing."""
        return self._values.get(key, "").strip() or default

    def require(self, key: str) -> str:
        """Return a required setting, raising ``SettingsError`` if it is missing."""
        if value := self.get(key):
            return value
        raise SettingsError(f"the setting {key} is missing")

    def choice(self, key: str, *choices: str) -> str:
        """Return a setting validated against ``choices``, defaulting to the first choice."""
        value = self.get(key, choices[0]).lower()
        if value not in choices:
            raise SettingsError(
                f"{key} must be one of {', '.join(choices)}, not {value!r}"
            )
        return value

    def flag(self, key: str) -> bool:
        """Return a boolean setting, defaulting to False."""
        return self.choice(key, "false", "true") == "true"

    def names(self, key: str) -> tuple[str, ...]:
        """Parse a comma-separated setting into its distinct, non-empty entries."""
        entries = (entry.strip() for entry in self.get(key).split(","))
        return tuple(dict.fromkeys(filter(None, entries)))

    def section(self, prefix: str) -> dict[str, str]:
        """Return the settings whose keys start with ``prefix``, with the prefix stripped."""
        keys = (key for key in self._values if key.startswith(prefix))
        return {key.removeprefix(prefix): self._values[key] for key in keys}


@dataclass(frozen=True)
class Subscription:
    """A message source and the topics to consume from it."""

    source: MessageSource
    topics: tuple[str, ...]

    @classmethod
    def from_config(cls, config: Config) -> Self:
        """Parse the source settings, failing fast if a required one is missing."""
        topics = config.names("kafka.topic")
        if not topics:
            raise SettingsError("the setting kafka.topic is missing")
        source_type = config.choice("eventlake.source", "kafka", *FOLDER_FORMATS)
        options = config.section("eventlake.source.option.")
        if source_type == "kafka":
            servers = config.require("kafka.bootstrap.servers")
            return cls(
                KafkaBroker(servers, _resolve_credentials(config), options), topics
            )
        return cls(
            FolderSource(config.require("eventlake.source.path"), source_type, options),
            topics,
        )


@dataclass(frozen=True)
class PipelineSettings:
    """Settings for a pipeline run.

    ``database`` is a ``schema`` or a ``catalog.schema``. Each target has a ``database`` and a
    ``location``. Without a ``subscription``, the run skips ingestion and starts from the existing
    raw table.
    """

    location: str
    database: str = "eventlake"
    subscription: Subscription | None = None
    continuous: bool = False
    trigger_interval: str = "10 seconds"
    rebalance: bool = True
    extra_fields: str = ""
    extra_rules: Mapping[str, str] = field(default_factory=dict)
    quarantine: bool = False
    progress_log: bool = False
    live_jobs: tuple[str, ...] = ()
    table_stream_options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_config(cls, config: Config, ingest: bool = True) -> Self:
        """Parse and validate the run's settings, skipping the source if ``ingest`` is False."""
        should_ingest = ingest and config.get("eventlake.source").lower() != "none"
        name_parts = config.get("eventlake.catalog"), config.get(
            "eventlake.database", cls.database
        )
        return cls(
            location=config.require("eventlake.location"),
            database=".".join(filter(None, name_parts)),
            subscription=Subscription.from_config(config) if should_ingest else None,
            continuous=config.flag("eventlake.continuous"),
            trigger_interval=config.get(
                "eventlake.trigger.interval", cls.trigger_interval
            ),
            rebalance=config.choice("eventlake.rebalance", "true", "false") == "true",
            extra_fields=config.get("eventlake.extra.fields"),
            extra_rules=config.section("eventlake.rule."),
            quarantine=config.flag("eventlake.quarantine"),
            progress_log=config.flag("eventlake.progress.log"),
            live_jobs=config.names("eventlake.live.jobs"),
            table_stream_options=config.section("eventlake.table.option."),
        )

    def stream_options(self) -> dict[str, str]:
        """Return options for streams between layers, adding a batch size limit if none is set."""
        has_limit = any(
            key.lower().endswith("pertrigger") for key in self.table_stream_options
        )
        defaults = {} if has_limit else {"maxBytesPerTrigger": str(DEFAULT_BATCH_BYTES)}
        return {**defaults, **self.table_stream_options}

    def warehouse(self, spark: SparkSession) -> Warehouse:
        """Open the warehouse that the run writes to."""
        return Warehouse(spark, self.location, self.database)


def destination_from(config: Config) -> KafkaBroker | FolderDestination:
    """Return the publisher's sink: a directory if configured, else Kafka (localhost by default)."""
    if path := config.get("eventlake.destination.path"):
        return FolderDestination(path)
    return KafkaBroker(
        config.get("kafka.bootstrap.servers", DEFAULT_SERVERS),
        _resolve_credentials(config),
    )


def _resolve_credentials(config: Config) -> SaslCredentials | None:
    """Read Kafka credentials from the config, falling back to environment variables.

    Raises ``SettingsError`` if only one of the key and secret is set.
    """
    key = config.get("kafka.api.key", os.environ.get("EVENTLAKE_KAFKA_API_KEY", ""))
    secret = config.get(
        "kafka.api.secret", os.environ.get("EVENTLAKE_KAFKA_API_SECRET", "")
    )
    if bool(key) != bool(secret):
        raise SettingsError(
            f"the setting kafka.api.{'secret' if key else 'key'} is missing"
        )
    return SaslCredentials(key, secret) if key else None
