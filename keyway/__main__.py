"""``python -m keyway``: the load command line (see :mod:`keyway.cli`)."""

import sys

from keyway.cli import main

sys.exit(main())
