from routerisk.cli import main

main()
