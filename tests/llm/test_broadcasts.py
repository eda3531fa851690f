"""Test that broadcast objects are usable where the package cannot be imported."""

from __future__ import annotations

import pickle
import subprocess
import sys
from types import SimpleNamespace

from loanscape.llm.broadcasts import broadcast_with_classes
from loanscape.llm.license_matching import LicenseMatcher
from loanscape.llm.license_templates import standard_templates

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = """
import pickle, sys
sys.modules["loanscape"] = None
print(pickle.load(sys.stdin.buffer).stated_license("MIT License", False)[0])
"""


def test_broadcast_unpickles_without_package():
    spark = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    payload = broadcast_with_classes(spark, LicenseMatcher(standard_templates(), 0.55))
    output = subprocess.check_output(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT], input=payload
    )
    assert output.strip() == b"MIT"
