"""Entry point for ``python -m staffmart`` and ``spark-submit staffmart/__main__.py``."""

import sys

from staffmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
