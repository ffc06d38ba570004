import sys

from lotworth.cli import main

sys.exit(main())
