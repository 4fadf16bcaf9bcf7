import sys

from tradetrail.cli import main

sys.exit(main())
