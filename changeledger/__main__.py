from changeledger.cli import main

main()
