"""CLI entry point for `python -m pawledger` and `spark-submit pawledger/__main__.py`."""

import sys

from pawledger.cli import main

sys.exit(main())
