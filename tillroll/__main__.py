"""Entry point for `python -m tillroll` and for spark-submit."""

import sys

from tillroll.cli import main

sys.exit(main())
