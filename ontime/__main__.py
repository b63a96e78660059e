"""``python -m ontime`` runs the command line (see ``ontime.cli``)."""

import sys

from ontime.cli import main

main(sys.argv[1:])
