from natalink.cli import main

main()
