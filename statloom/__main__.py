from statloom.cli import main

main()
