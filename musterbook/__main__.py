from musterbook.cli import main

main()
