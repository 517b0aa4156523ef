"""Run the command-line entry points: ``python -m xmlzones publish|ingest|promote ...``."""

import sys

from xmlzones.cli import main

main(sys.argv[1:])
