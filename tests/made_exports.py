"""Three small CSV exports without line numbers. All customer and order data is synthetic."""

from pathlib import Path

from tallyworks.plans.retail.cleaning import EXPORTS

_ROWS = {
    "customers": [
        "1, Ann ,Ash,ANN@x.example,(555) 010-0000,13-07-2023,U.S.A.,mn,007,y,-5",
        "1,Later,Line,later@x.example,,2023-01-01,,,,,",
        "01,Twin,Ash,twin@x.example,,2023-01-01,us,,,,",
        "2,Bo,None,bo@x.example,,2023-01-01,,,,,",
        "2,Bo,Birch,bo@x.example,,2023-01-01,,,,,",
        "3,Cy,Cole,cy@x.example,12,01/02/2023,,,,maybe,1e3",
    ],
    "products": [
        'P1,"""BLUE"" mug, tall",KITCHEN,acme,"399,99","12,50",-3,-1.5 kg,2020/01/01,TRUE',
        'P2,tent,camp,,"$1,234.50",800,9.9,?,,',
        "p3,lamp,camp,,5,,,,,",
        "P4,rope,camp,,-5,,,,,",
    ],
    "orders": [
        "R1,1,P1,2024-01-05,01/05/2024,2.9,$399.99,0,799.98,VISA,shipped",
        " R1,1,P2,2024-01-06,,1,,,,,",
        "R2,1,P2,2024-02-05,2024-02-04,1,-1,100.5,abc,,lost",
        "R3,01,P1,2024-01-05,,1,,,,,",
        "R4,3,P4,2024-01-05,,1,,,,,",
        "R5,3,P1,2024-01-05,,0,,,,,",
        "R5 ,3,P1,2024-01-05,,1,,,,,",
        "N/A,3,P1,2024-01-05,,1,,,,,",
    ],
}


def write_exports(output_dir: Path) -> str:
    """Write `customers.csv`, `products.csv` and `orders.csv` to a new folder."""
    output_dir.mkdir()
    for export in EXPORTS:
        lines = [",".join(export.cells), *_ROWS[export.name]]
        (output_dir / f"{export.name}.csv").write_text("\n".join(lines) + "\n")
    return str(output_dir)
