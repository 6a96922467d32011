from twinslot.cli import main

main()
