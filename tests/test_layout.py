"""Tests that packages do not import from higher layers."""

import re
from pathlib import Path

import pytest

import ledgerloom

LAYERS = (
    "runtime",
    "functions",
    "operators",
    "sources",
    "coverage",
    "reports",
    "quality",
    "analytics",
    "models",
    "plans",
    "streaming",
    "llm",
)


@pytest.mark.parametrize("layer", LAYERS)
def test_package_does_not_import_higher_layers(layer):
    module_paths = (Path(ledgerloom.__file__).parent / layer).glob("*.py")
    source = "".join(path.read_text() for path in module_paths)
    imported_packages = set(
        re.findall(r"^from ledgerloom\.(\w+)", source, re.MULTILINE)
    )
    assert not imported_packages & set(LAYERS[LAYERS.index(layer) + 1 :])
