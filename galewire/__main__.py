from galewire.cli import main

main()
