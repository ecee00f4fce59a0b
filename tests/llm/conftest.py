"""Let Python workers import the library from wherever the tests run."""

from __future__ import annotations

import os
from pathlib import Path

import faresight

os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(faresight.__file__).parents[1]), os.environ.get("PYTHONPATH")]))
