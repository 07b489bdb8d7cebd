import sys

from runsieve.cli import main

sys.exit(main())
