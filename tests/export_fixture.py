"""A small raw billing export with the dirty cases a loader meets (all values invented)."""

F1 = """Invoice number,INV-0003
Invoice date,2024-01-31
Due date,2024-03-01
Billing ID,0000-0000
Billing account ID,ACCT-1
Currency,EUR
Exchange rate,1
Total amount due,"1,478.01"
Billing account name,Account,Project name,Project ID,Hierarchy,Service,Service ID,SKU,SKU ID,Credit type,Cost type,Start,End,Usage,Unit,Unrounded cost,Cost
Acme,ACCT-1,Alpha,p1,org/a,Compute,s1,Core,k1,,Usage,2024-01-01,2024-01-31,229,hour,229.004,229.00
Acme,ACCT-1,Alpha,p1,org/a,Storage,s2,"Disk, standard",k2,,Usage,2024-01-01,2024-01-31,"1,234,567.891",GiB,"1,200.005","1,200.01"
Acme,ACCT-1,Alpha,p1,org/a,Compute,s1,Core,k1,PROMOTION,Usage,2024-01-01,2024-01-31,,,-29,-29.00
Acme,ACCT-1,Alpha,p1,org/a,Compute,s1,Core,k1,PROMOTION,Usage,2024-01-01,2024-01-31,,,-1,-1.00
Acme,ACCT-1,Beta,p2,org/b,Compute,s1,Core,k1,,Usage,2024-01-01,2024-01-31,2,hour,2,2.00
Acme,ACCT-1,Beta,p2,org/b,Compute,s1,Core,k1,,Usage,2024-01-01,2024-01-31,2,hour,2,2.00
Acme,ACCT-1,[Charges not specific to a project],,,Support,s8,Plan,k8,,Usage,2024-01-01,2024-01-31,1,month,50,50.00
Acme,ACCT-1,Alpha,p1,org/a,Compute,s1,VAT,k7,,Tax,2024-01-01,2024-01-31,,,20,20.00
Acme,ACCT-1,,,,Network,s3,Egress,k4,,Usage,2024-01-01,2024-01-31,5,GiB,5,5.00
,,,,,,,,,,Total,,,,,1478.009,1478.01
"""


def write(folder: str, name: str, text: str, crlf: bool = False) -> str:
    import os
    path = os.path.join(folder, name)
    data = text.replace("\n", "\r\n") if crlf else text
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(data)
    return path


def with_labels(text: str) -> str:
    """Every line gets an eighteenth field, as some exports carry a Labels column."""
    return "\n".join(line + ",x" if line else line for line in text.split("\n"))
