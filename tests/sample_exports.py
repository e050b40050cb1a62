"""Synthetic ledger and receivables exports, small enough to verify results by hand."""

from datetime import date

AS_OF = date(2023, 6, 30)

LEDGER_CSV = """\
Date,Transaction_ID,Account_Code,Account_Name,Description,Debit,Credit,Department,Notes
2023-01-10,TXN-1,4000,fees,a,,"$1,000.00",sales,
2023-01-10,TXN-1,4000,fees,a,,"$1,000.00",sales,
"January 10, 2023",TXN-2,4000 ,FEES,b,,1000, Sales,
02/03/2023,TXN-3,ACC-4100,retainer,c,,500,sales,
15/04/2023,TXN-4,4000,fees,d,,750,sales,
20-Apr-2023,TXN-5,5100,rent,"e ""1\\\\2"",
f",300,,admin,
2023-04-21,TXN-6,0100,cash,g,50,,admin,
,TXN-7,4000,fees,h,,999,sales,
,,,,,,,,
"""

RECEIVABLES_CSV = """\
Invoice_Date,Invoice_Number,Customer_Name,Amount_Due,Amount_Paid,Due_Date,Status,Notes
06/15/2023,INV-1,o'harra mills,"$12,000",1000,07/15/2023,partial,
2023-03-31,INV-2,ZED LLP,200,,never,OVERDUE,
2023-03-31,INV-3,Zed Llp,0,,,Open,
2023-01-05,INV-4,Zed Llp,80,80,,Paid,
"""
