from tendermill.cli import main

main()
