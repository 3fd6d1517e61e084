from beatlens.cli import main

main()
