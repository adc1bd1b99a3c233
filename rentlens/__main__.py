from rentlens.cli import main

main()
