"""Load settings for both feeds from a TOML file and validate them before writing any output."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from rosterfeed.errors import PathError, SettingsError
from rosterfeed.plans.students import feed as student_feed
from rosterfeed.plans.students.contacts import STREET_PLACEHOLDER
from rosterfeed.plans.students.population import LISTED_PROGRAMS
from rosterfeed.plans.workforce import feed as workforce_feed
from rosterfeed.plans.workforce.assignments import DEFAULT_JOB_RULES, JobRules
from rosterfeed.sources.feeds import validate_file_name

EXAMPLE_SETTINGS = str(Path(__file__).with_name("example_settings.toml"))

# Matches Spark date patterns made of day, month and year fields, with optional separators.
_DATE_FORMAT = re.compile(r"(?:d{1,2}(?!d)|M{1,4}(?!M)|(?:yy){1,2}(?!y)|[-/., ])+")


@dataclass(frozen=True)
class FeedSettings:
    """Site-specific feed configuration. The defaults produce the standard feeds."""

    job_rules: JobRules = DEFAULT_JOB_RULES
    workforce_labels: tuple[str, ...] = workforce_feed.LABELS
    workforce_file: str | None = None
    programs: tuple[str, ...] = LISTED_PROGRAMS
    lexical: bool = False
    no_street: str = STREET_PLACEHOLDER
    date_format: str = student_feed.DATE_FORMAT
    student_labels: tuple[str, ...] = student_feed.LABELS
    student_file: str | None = None

    @classmethod
    def from_file(cls, path: str) -> FeedSettings:
        """Read a file like `example_settings.toml`, on the machine where the job starts."""
        try:
            return cls.from_mapping(tomllib.loads(Path(path).read_text("utf-8")))
        except (OSError, ValueError) as error:
            raise SettingsError(
                f"cannot read the settings in '{path}': {error}"
            ) from error

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> FeedSettings:
        """Parse a config mapping, raising a `SettingsError` naming any unknown or invalid key."""
        sections = _parse_settings(
            "", config, {"workforce": _parse_table, "students": _parse_table}
        )
        workforce = _parse_settings(
            "workforce.", sections.get("workforce", {}), _WORKFORCE_PARSERS
        )
        students = _parse_settings(
            "students.", sections.get("students", {}), _STUDENT_PARSERS
        )
        excluded_prefixes = students.get("excluded_program_prefixes", ())
        programs = students.get("programs", LISTED_PROGRAMS)
        return cls(
            workforce_labels=workforce.pop("labels", cls.workforce_labels),
            workforce_file=workforce.pop("file_name", None),
            job_rules=JobRules(**workforce),
            programs=tuple(
                code for code in programs if not code.startswith(excluded_prefixes)
            ),
            lexical=students.get("version_order") == "text",
            no_street=students.get("street_placeholder", cls.no_street),
            date_format=students.get("date_format", cls.date_format),
            student_labels=students.get("labels", cls.student_labels),
            student_file=students.get("file_name"),
        )


def _parse_settings(
    prefix: str, config: Mapping, parsers: Mapping[str, Callable]
) -> dict[str, Any]:
    parsed = {}
    for name, value in config.items():
        if name not in parsers:
            raise SettingsError(
                f"unknown setting {prefix}{name}; known are {', '.join(parsers)}"
            )
        try:
            parsed[name] = parsers[name](value)
        except (ValueError, PathError) as error:
            raise SettingsError(f"setting {prefix}{name}: {error}") from error
    return parsed


def _require(value: Any, condition: object, expected: str) -> Any:
    if not condition:
        raise ValueError(f"expected {expected}, not {value!r}")
    return value


def _parse_table(value: Any) -> Mapping:
    return _require(value, isinstance(value, Mapping), "a table")


def _parse_text(value: Any) -> str:
    is_valid = isinstance(value, str) and re.fullmatch(r'[^"\t\r\n]+', value)
    return _require(value, is_valid, "text without quotes, tabs or line breaks")


def _parse_codes(value: Any) -> tuple[str, ...]:
    return tuple(
        map(
            _parse_text,
            _require(value, isinstance(value, list | tuple), "a list of codes"),
        )
    )


def _parse_file_name(value: Any) -> str:
    validate_file_name(_parse_text(value))
    return value


def _parse_version_order(value: Any) -> str:
    return _require(value, value in ("number", "text"), "'number' or 'text'")


def _parse_date_format(value: Any) -> str:
    return _require(
        value,
        _DATE_FORMAT.fullmatch(_parse_text(value)),
        "a pattern such as 'yyyy-MM-dd'",
    )


def _make_labels_parser(
    defaults: Mapping[str, str],
) -> Callable[[Any], tuple[str, ...]]:
    def parse_labels(value: Any) -> tuple[str, ...]:
        overrides = _parse_settings(
            "labels.", _parse_table(value), dict.fromkeys(defaults, _parse_text)
        )
        return tuple({**defaults, **overrides}.values())

    return parse_labels


_WORKFORCE_PARSERS = {
    "file_name": _parse_file_name,
    "statuses": _parse_codes,
    "excluded_classes": _parse_codes,
    "suffixes": _parse_codes,
    "labels": _make_labels_parser(
        dict(zip(workforce_feed.LAYOUT.columns, workforce_feed.LABELS))
    ),
}
_STUDENT_PARSERS = {
    "file_name": _parse_file_name,
    "programs": _parse_codes,
    "excluded_program_prefixes": _parse_codes,
    "version_order": _parse_version_order,
    "date_format": _parse_date_format,
    "street_placeholder": _parse_text,
    "labels": _make_labels_parser(student_feed.FIELD_LABELS),
}
