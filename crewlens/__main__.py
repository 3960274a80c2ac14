"""Entry point for ``python -m crewlens``."""

import sys

from crewlens.cli import main

sys.exit(main())
