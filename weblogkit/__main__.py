"""``python -m weblogkit``: see ``weblogkit.cli``."""

import sys

from weblogkit.cli import main

sys.exit(main())
