from tallygrove.cli import main

main()
