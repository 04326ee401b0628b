import sys

from gantrywatch.cli import main

sys.exit(main())
