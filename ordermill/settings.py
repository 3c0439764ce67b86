"""Build job settings from a configuration file and command-line arguments."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import MISSING, Field, fields
from datetime import date, datetime
from pathlib import Path
from types import NoneType
from typing import Any, TypeVar, get_args, get_origin, get_type_hints

from ordermill.errors import SettingsError
from ordermill.functions.dates import in_utc
from ordermill.sources.files import Input

S = TypeVar("S")


def read_config(path: str) -> dict[str, Any]:
    """Read settings from a TOML, JSON or YAML file. YAML requires PyYAML."""
    parsers = {
        ".toml": tomllib.loads,
        ".json": json.loads,
        ".yaml": _parse_yaml,
        ".yml": _parse_yaml,
    }
    config_file = Path(path)
    if config_file.suffix not in parsers:
        raise SettingsError(
            f"The name of configuration {path} must end in {', '.join(parsers)}"
        )
    try:
        values = parsers[config_file.suffix](config_file.read_text(encoding="utf-8"))
    except (ImportError, OSError, ValueError) as exc:
        raise SettingsError(f"Cannot read configuration {path}: {exc}") from exc
    if not isinstance(values, dict):
        raise SettingsError(f"Configuration {path} must map setting names to values")
    return values


def _parse_yaml(text: str) -> Any:
    import yaml

    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as exc:
        raise ValueError(exc) from exc


def is_required(field: Field) -> bool:
    return field.default is MISSING and field.default_factory is MISSING


def build_settings(settings_cls: type[S], values: Mapping[str, Any]) -> S:
    """Instantiate a settings dataclass from raw values, rejecting unknown keys to catch typos."""
    field_types = get_type_hints(settings_cls)
    if unknown := [name for name in values if name not in field_types]:
        raise SettingsError(
            f"Unknown settings: {', '.join(unknown)}; known are {', '.join(field_types)}"
        )
    if missing := [
        f.name for f in fields(settings_cls) if is_required(f) and f.name not in values
    ]:
        raise SettingsError(f"Missing settings: {', '.join(missing)}")

    converted = {}
    for name, value in values.items():
        try:
            converted[name] = _convert(value, field_types[name])
        except (KeyError, TypeError, ValueError) as exc:
            raise SettingsError(f"{value!r} is not a valid value for {name}") from exc
    return settings_cls(**converted)


def _convert(value: Any, target_type: Any) -> Any:
    if NoneType in get_args(target_type):
        return None if value is None else _convert(value, get_args(target_type)[0])
    if value is None:
        raise ValueError("no value")
    if isinstance(value, str) and value.startswith("{") and target_type is not str:
        value = json.loads(value)

    if target_type is Input:
        return build_settings(
            Input, {"path": value} if isinstance(value, str) else value
        )
    if get_origin(target_type) is Mapping:
        return dict(value)
    if get_origin(target_type) is Sequence:
        items = value.split(",") if isinstance(value, str) else value
        return tuple(_convert(item, get_args(target_type)[0]) for item in items)
    if target_type is bool:
        return {"true": True, "false": False}[str(value).lower()]
    if target_type is datetime:
        return in_utc(datetime.fromisoformat(str(value)))
    if target_type is date:
        return date.fromisoformat(str(value))
    return target_type(str(value))
