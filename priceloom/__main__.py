from priceloom.cli import main

main()
