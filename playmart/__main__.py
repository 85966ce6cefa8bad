"""``python -m playmart``: see :mod:`playmart.cli`."""

import sys

from playmart.cli import main

sys.exit(main())
