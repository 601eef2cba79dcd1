import sys

from cabsight.cli import main

sys.exit(main())
