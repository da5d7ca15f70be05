from branchvoice.cli import main

main()
