"""Entry point for ``python -m clinicmart`` and ``spark-submit``."""

import sys

from clinicmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
