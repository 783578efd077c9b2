from cyclewatch.cli import main

raise SystemExit(main())
