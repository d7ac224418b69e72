"""Entry point for ``python -m forecourt``."""

import sys

from forecourt.cli import main

sys.exit(main())
