from sitetally.cli import main

main()
