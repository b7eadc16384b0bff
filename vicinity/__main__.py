"""Run ``python -m vicinity``; see :mod:`vicinity.cli`."""

import sys

from vicinity.cli import main

sys.exit(main())
