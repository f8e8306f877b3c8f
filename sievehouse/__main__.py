"""CLI entry point: ``python -m sievehouse --help``."""

import sys

from sievehouse.cli import main

sys.exit(main())
