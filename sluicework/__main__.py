"""Entry point for ``python -m sluicework`` and spark-submit."""

import sys

from sluicework.cli import main

sys.exit(main())
