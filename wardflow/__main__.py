"""Run with ``python -m wardflow``, or pass this file to spark-submit."""

import sys

from wardflow.cli import main

sys.exit(main())
